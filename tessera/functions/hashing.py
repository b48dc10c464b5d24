"""The deterministic hash used for every seeded choice.

``h(s)`` is the first 8 hex digits of the MD5 digest of the UTF-8 string ``s``,
read as an unsigned integer.  The same value is easy to compute in any SQL
engine, so seeded starts are reproducible outside Spark too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_hash(s: Column) -> Column:
    """h(s) as BIGINT in [0, 2^32)."""
    return F.conv(F.substring(F.md5(s), 1, 8), 16, 10).cast("bigint")


def seeded_key_hash(seed: int, *parts: Column | str) -> Column:
    """h('<seed>:<part1>:<part2>...') with numbers written in decimal."""
    cols = [F.lit(str(seed))] + [F.col(p) if isinstance(p, str) else p for p in parts]
    return md5_prefix_hash(F.concat_ws(":", *[c.cast("string") for c in cols]))
