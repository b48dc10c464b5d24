"""Global row numbers without funnelling every row through one task.

``Window.orderBy`` with no partition moves the whole table into a single
partition.  Instead, sort with a range-partitioned ``orderBy``, count the rows
of each sorted partition (one small row per partition reaches the driver),
turn the counts into offsets, and number rows inside each partition.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: list[Column], name: str = "rn") -> DataFrame:
    """Adds ``name``: 1-based position under ``order``, which must be a total order."""
    spark = df.sparkSession
    ranged = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    counts = sorted((r._pid, r.n) for r in ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for pid, n in counts:
        offsets.append((pid, total))
        total += n
    off = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _off long")
    w = Window.partitionBy("_pid").orderBy(*order)
    return (
        ranged.join(F.broadcast(off), "_pid")
        .withColumn(name, F.row_number().over(w) + F.col("_off"))
        .drop("_pid", "_off")
    )
