"""Parse raw point lines: ``id x y``, split at every single white-space character.

Headers, blank lines, missing fields and coordinates that are not finite decimal
numbers are set aside with the first reason they fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.rows import keep_rows
from tessera.functions.text import ASCII_WS_CLASS, bigint_digits
from tessera.sources.points import valid_points


def _coordinate(c: Column) -> Column:
    """A finite decimal number, perhaps with an exponent, as DOUBLE."""
    v = F.when(c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), c.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def parse_point_lines(lines: DataFrame) -> DataFrame:
    """All lines with point_id, x, y and ``reason`` (NULL when valid)."""
    fields = lines.select("line_no", "line", F.split("line", ASCII_WS_CLASS, -1).alias("parts")).select(
        "line_no",
        "line",
        bigint_digits(F.get("parts", F.lit(0))).alias("point_id"),
        _coordinate(F.get("parts", F.lit(1))).alias("x"),
        _coordinate(F.get("parts", F.lit(2))).alias("y"),
    )
    reason = (
        F.when(F.col("point_id").isNull(), F.lit("bad_id"))
        .when(F.col("x").isNull(), F.lit("bad_x"))
        .when(F.col("y").isNull(), F.lit("bad_y"))
    )
    return fields.withColumn("reason", reason)


def line_points(parsed: DataFrame) -> DataFrame:
    """point_id, x, y of every readable point whose lines all agree."""
    return valid_points(keep_rows(parsed, F.col("reason").isNull(), ["point_id", "x", "y"]))


def point_line_rejects(parsed: DataFrame) -> DataFrame:
    """line_no, line and reason of unreadable lines, and of those that disagree on a point ('conflict')."""
    readable = keep_rows(parsed, F.col("reason").isNull(), ["line_no", "line", "point_id"])
    conflicts = readable.join(line_points(parsed), "point_id", "left_anti")
    return keep_rows(parsed, F.col("reason").isNotNull(), ["line_no", "line", "reason"]).unionByName(
        conflicts.select("line_no", "line", F.lit("conflict").alias("reason"))
    )
