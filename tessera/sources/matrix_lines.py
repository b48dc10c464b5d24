"""Parse the lines of a dense rating matrix: a movie id, then one rating per user.

Fields stand between single spaces; white space at a line's end does not count.
Lines with a bad id, a bad rating or fewer ratings than the widest readable line are
set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import bigint_digits, decimal_number, strip_trailing_ws


def parse_matrix_lines(lines: DataFrame) -> DataFrame:
    """line_no, id, features and ``reason`` (NULL when valid) of all lines."""
    fields = lines.select("line_no", F.split(strip_trailing_ws(F.col("line")), " ", -1).alias("parts")).select(
        "line_no",
        bigint_digits(F.get("parts", F.lit(0))).alias("id"),
        F.transform(F.slice("parts", 2, F.greatest(F.size("parts") - 1, F.lit(0))), decimal_number).alias("features"),
    )
    readable = F.col("id").isNotNull() & F.forall("features", lambda v: v.isNotNull())
    width = fields.where(readable).select(F.max(F.size("features"))).scalar()
    reason = (
        F.when(F.col("id").isNull(), F.lit("bad_id"))
        .when(~readable, F.lit("bad_rating"))
        .when(F.size("features") < width, F.lit("too_short"))
    )
    return fields.withColumn("reason", reason)


def item_vectors(parsed: DataFrame) -> DataFrame:
    """id, features: one vector per movie, from its lowest valid line."""
    valid = parsed.where(F.col("reason").isNull())
    return valid.groupBy("id").agg(F.min_by("features", "line_no").alias("features"))


def matrix_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("line_no", "reason")
