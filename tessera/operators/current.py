"""Current ratings: one rating per (user, movie), the latest line winning.

The winner of a pair is the line with the latest ``rated_at`` (a missing time is
earlier than any time), then the larger line number.  That order is encoded as
a struct so the winner is a plain ``max`` aggregate: Spark combines it
map-side before the shuffle, so a hot pair or a hot movie never lands whole in
one task.  Because the same rule decides between a stored row and a new line,
merging new lines into a stored table gives exactly the result of one run over
all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CURRENT_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "n_lines"]
STORED_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "line_no", "n_lines"]


def winner_key() -> Column:
    """Ordering struct: later time wins, a missing time loses, then larger line_no."""
    return F.struct(
        F.col("rated_at").isNotNull().alias("timed"),
        F.col("rated_at").alias("at"),
        F.col("line_no").alias("line"),
        F.col("rating").alias("value"),
    )


def _reduce(rows: DataFrame, count: Column) -> DataFrame:
    return (
        rows.groupBy("user_id", "movie_id")
        .agg(F.max(winner_key()).alias("w"), count.alias("n_lines"))
        .select(
            "user_id",
            "movie_id",
            F.col("w.value").alias("rating"),
            F.col("w.at").alias("rated_at"),
            F.col("w.line").alias("line_no"),
            "n_lines",
        )
    )


def current_ratings_stored(ratings: DataFrame) -> DataFrame:
    """Current ratings keeping the winning ``line_no``, the form that is merged into."""
    return _reduce(ratings, F.count(F.lit(1)))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id) with the winning rating and the line count."""
    return current_ratings_stored(ratings).select(*CURRENT_COLUMNS)


def merge_stored(parts: DataFrame) -> DataFrame:
    """One row per pair from any number of reduced tables (with ``line_no`` and ``n_lines``) put together.

    The same rule picks the winner and line counts add up, so merging batch by batch
    equals one pass over all lines.
    """
    return _reduce(parts.select(*STORED_COLUMNS), F.sum("n_lines"))
