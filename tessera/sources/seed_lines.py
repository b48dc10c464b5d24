"""Seed lists: one post id per line, with a comma after all but the last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import bigint_digits, trim_ascii


def seeds(lines: DataFrame) -> DataFrame:
    """cluster, tweet_id: cluster i starts from the post on the i-th line.

    A line that holds no id keeps its place with a NULL one, so that looking it up fails.
    The list has one line per cluster, so numbering it in one task is fine.
    """
    return lines.select(
        F.row_number().over(Window.orderBy("line_no")).cast("int").alias("cluster"),
        bigint_digits(F.regexp_replace(trim_ascii(F.col("line")), ",$", "")).alias("tweet_id"),
    )
