"""Connected components of links that are never gathered in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import discard, stored


def local_components(n: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each of ``n`` items over the links ``x[i]`` to ``y[i]``."""
    labels = np.arange(n)
    while True:
        least = np.minimum(labels[x], labels[y])
        new = labels.copy()
        np.minimum.at(new, x, least)
        np.minimum.at(new, y, least)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Columns node and component (its smallest node) for every node of ``links``, whose two columns name linked nodes.

    Each round hangs all neighbours of a node on the smallest of them, first the larger
    neighbours and then the smaller ones, until nothing moves; chains shorten by half or more
    a round.  A hub's neighbours are joined, never collected.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node <> to").distinct()
    before, last = None, None
    while True:
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()
        least = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(least, "node").where("to <> low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        links = stored(small.union(least).distinct(), spark, "components")
        if last is not None:
            discard(last)
        last = links
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == before:
            return links.select("node", F.col("to").alias("component")).union(links.select("to", "to").distinct())
        before = state
