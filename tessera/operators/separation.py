"""How well groups of vectors separate: the silhouette with squared distances.

The mean squared distance of a vector to a group is its squared distance to the group's mean plus
the group's own spread.  So the mean and spread of each group are enough, and no pairs are made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _squared(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x)


def mean_silhouette(grouped: DataFrame) -> float:
    """Mean silhouette of vectors (cluster, embedding), whose clusters are few.

    A vector's silhouette is (b - a) / max(a, b): a is its mean squared distance to the others of its
    group, b the least one to another group.  It is 0 where a or b doesn't exist or both are 0.
    """
    places = grouped.select("cluster", F.posexplode("embedding").alias("place", "value"))
    means = places.groupBy("cluster", "place").agg(F.avg("value").alias("mean"), F.count("*").alias("size"), F.var_pop("value").alias("spread"))
    groups = means.groupBy("cluster").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "mean"))), lambda x: x["mean"]).alias("mean"),
        F.max("size").alias("size"),
        F.sum("spread").alias("spread"),
    )
    rows = groups.collect()
    if not rows:
        return 0.0
    own = others = F.lit(None).cast("double")
    for row in rows:
        away = _squared(F.col("embedding"), F.array(*[F.lit(x) for x in row["mean"]])) + F.lit(row["spread"])
        here = F.col("cluster") == row["cluster"]
        if row["size"] > 1:
            own = F.when(here, away * F.lit(row["size"] / (row["size"] - 1))).otherwise(own)
        others = F.least(others, F.when(~here, away))
    distances = grouped.select(own.alias("a"), others.alias("b"))
    score = F.when(F.greatest("a", "b") > 0, (F.col("b") - F.col("a")) / F.greatest("a", "b"))
    return distances.agg(F.avg(F.when(F.col("a").isNull() | F.col("b").isNull(), 0.0).otherwise(F.coalesce(score, F.lit(0.0))))).first()[0]
