"""Movie grouping jobs over user-rating vectors: k-means, cluster reports, neighbours.

Every function takes ``(spark, data_dir)`` with ``data_dir`` holding the Parquet
tables ``rating_lines`` and ``movie_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import vector_kmeans as vk
from tessera.operators.pearson import all_neighbours, dense_pearson_scores, top_scores
from tessera.operators.rating_stats import genre_pieces
from tessera.plans.ratings import load_catalogue, load_current
from tessera.session import computed_once, new_work_dir, read_table
from tessera.sources import matrix_lines as mx
from tessera.sources.movie_lines import movie_rejects as rejected_lines

K = 10
ROUNDS = 5


def run_movie_kmeans(spark: SparkSession, data_dir: str) -> vk.VectorKMeansRun:
    return vk.vector_kmeans(load_current(spark, data_dir), K, ROUNDS)


def movie_vector_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated movie's cluster and distance to its final centre."""
    return run_movie_kmeans(spark, data_dir).assignment


def movie_cluster_report(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Up to n catalogue entries per cluster: the n lowest movie ids, then the catalogue join."""
    assigned = run_movie_kmeans(spark, data_dir).assignment
    w = Window.partitionBy("cluster").orderBy("movie_id")
    first = assigned.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)
    return first.join(load_catalogue(spark, data_dir), "movie_id").select(
        "cluster", "movie_id", "title", "genres"
    )


def cluster_genre_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (cluster, genre): catalogue movies of that genre and their share of the cluster."""
    assigned = run_movie_kmeans(spark, data_dir).assignment
    cat = load_catalogue(spark, data_dir)
    in_cat = assigned.join(cat.select("movie_id"), "movie_id")
    sizes = in_cat.groupBy("cluster").agg(F.count(F.lit(1)).alias("catalogued"))
    mix = (
        in_cat.join(genre_pieces(cat), "movie_id")
        .groupBy("cluster", "genre")
        .agg(F.count(F.lit(1)).alias("movies"))
    )
    return mix.join(sizes, "cluster").select(
        "cluster", "genre", "movies", (F.col("movies") / F.col("catalogued")).alias("share")
    )


def all_movie_neighbours(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Every non-constant movie's five most Pearson-correlated movies."""
    return all_neighbours(load_current(spark, data_dir), n)


def movie_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines that cannot be read, with the first reason they fail."""
    return rejected_lines(read_table(spark, data_dir, "movie_lines"))


def read_item_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dense rating vector of every movie of the rating matrix."""
    return mx.item_vectors(mx.parse_matrix_lines(read_table(spark, data_dir, "matrix_lines")))


def matrix_similar_movies(spark: SparkSession, data_dir: str, out_dir: str | None = None, query_movie: int = 1, n: int = 5) -> DataFrame:
    """The n movies of the rating matrix most correlated with ``query_movie``, with title and genres.

    Writes the unreadable lines to ``rejects`` in ``out_dir``, or in a new work folder.
    """
    parsed = computed_once(mx.parse_matrix_lines(read_table(spark, data_dir, "matrix_lines")))
    mx.matrix_rejects(parsed).write.mode("overwrite").parquet(f"{out_dir or new_work_dir(spark, 'matrix-similar-movies')}/rejects")
    scores = dense_pearson_scores(mx.item_vectors(parsed), query_movie).where(F.col("movie_id") != query_movie)
    return top_scores(scores, load_catalogue(spark, data_dir), n)
