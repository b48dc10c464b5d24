"""Validate the 2-D points before grouping.

A row is usable when both coordinates are present and finite.  Exact repeats
of a row count once; a point id whose usable rows disagree on coordinates is
rejected whole.  The check is one grouped aggregation per point id (min and
max of each coordinate), so it needs no self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_INF = float("inf")


def _finite(c):
    return ~F.isnan(c) & (F.abs(c) < F.lit(_INF))


def _row_reason(df: DataFrame):
    x, y = F.col("x"), F.col("y")
    return F.when(x.isNull() | y.isNull(), F.lit("missing")).when(
        ~(_finite(x) & _finite(y)), F.lit("not_finite")
    )


def _per_point(points: DataFrame) -> DataFrame:
    usable = points.where(_row_reason(points).isNull())
    return usable.groupBy("point_id").agg(
        F.min("x").alias("x"),
        F.min("y").alias("y"),
        ((F.min("x") != F.max("x")) | (F.min("y") != F.max("y"))).alias("conflict"),
    )


def valid_points(points: DataFrame) -> DataFrame:
    """One row per usable, unambiguous point id with its stored coordinates."""
    return _per_point(points).where(~F.col("conflict")).select("point_id", "x", "y")


def point_rejects(points: DataFrame) -> DataFrame:
    """Rejected rows with ``reason`` 'missing', 'not_finite' or 'conflict'."""
    conflicted = _per_point(points).where(F.col("conflict")).select("point_id")
    unusable = points.select("point_id", "x", "y", _row_reason(points).alias("reason")).where(
        F.col("reason").isNotNull()
    )
    usable = points.where(_row_reason(points).isNull())
    conflict_rows = usable.join(conflicted, "point_id", "left_semi").select(
        "point_id", "x", "y", F.lit("conflict").alias("reason")
    )
    return unusable.unionByName(conflict_rows)


VALID_POINTS_CTE = """
usable_points AS (
  SELECT point_id, x, y FROM points
  WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
),
valid_points AS (
  SELECT point_id, min(x) AS x, min(y) AS y FROM usable_points
  GROUP BY point_id HAVING min(x) = max(x) AND min(y) = max(y)
)"""

VALIDATE_POINTS_SQL = f"""
WITH {VALID_POINTS_CTE}
SELECT point_id, x, y FROM valid_points
"""
