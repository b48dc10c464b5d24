"""Row selection that keeps an expensive parse evaluated once per row.

Parsers compute their fields in stages (split or parse once, then derive the
fields from the stored result).  A plain ``where`` on a derived column would be
pushed below those stages by the optimizer, which substitutes the whole parse
into the predicate and evaluates it again for every use.  ``keep_rows``
selects rows with a generator instead: each row becomes a zero- or one-element
array, which the optimizer does not push through, so the parse runs once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """The given columns of the rows where ``condition`` is true."""
    row = F.struct(*[F.col(c) for c in columns])
    return df.select(F.inline(F.filter(F.array(row), lambda _: condition)))
