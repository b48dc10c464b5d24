"""Grouping of embedding vectors, over the Parquet table ``embeddings`` of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.dense_kmeans import dense_kmeans, split_usable
from tessera.session import new_work_dir, read_table


def embedding_kmeans(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10, rounds: int = 5) -> DataFrame:
    """Cluster and distance of every usable vector; the ids of the others are written to ``rejects``."""
    usable, others = split_usable(read_table(spark, data_dir, "embeddings"))
    others.write.mode("overwrite").parquet(f"{out_dir or new_work_dir(spark, 'embedding-kmeans')}/rejects")
    return dense_kmeans(usable, k, rounds)
