"""K-means over movies' user-rating vectors, kept sparse.

A movie's vector has one position per distinct user (the rating, 0 where
unrated).  With millions of users a dense vector, or k dense centres shipped as
literals, does not scale, so nothing dense is ever built:

* a centre is a sparse table ``(cluster, user_id, value)``: the mean of its
  members' vectors is non-zero only on users who rated a member;
* the squared distance is ``|x|^2 - 2 x.c + |c|^2``; ``x.c`` only involves users
  who rated x, so it comes from one equi-join of the ratings with the centre
  entries on user id and one aggregation per movie (k conditional sums, so the
  k dot products of a movie land in one row without any cross join);
* a movie sharing no user with a centre has ``x.c = 0``, supplied by a left join.

The ratings are dealt by user once, so they stay where they are when they meet the centres.
The centre tables are checkpointed each round to cut the lineage.  Only k
scalars per round (sizes and |c|^2) reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import seeded_key_hash
from tessera.session import ensure_checkpoint_dir


@dataclass
class VectorKMeansRun:
    assignment: DataFrame  # movie_id, cluster, distance (to the final centres)
    centres: DataFrame  # cluster, user_id, value
    clusters: list[int]


def start_centres(ratings: DataFrame, k: int, seed: int = 31) -> tuple[list[int], DataFrame]:
    """The k movies with the smallest (h(seed:movie_id), movie_id); cluster i is the i-th."""
    movies = ratings.select("movie_id").distinct()
    picked = [
        r.movie_id
        for r in movies.select("movie_id", seeded_key_hash(seed, "movie_id").alias("h"))
        .orderBy("h", "movie_id")
        .limit(k)
        .collect()
    ]
    if len(picked) < k:
        raise ValueError(f"k={k} exceeds the number of rated movies ({len(picked)})")
    label = F.lit(None).cast("int")
    for i, m in enumerate(picked, start=1):
        label = F.when(F.col("movie_id") == m, F.lit(i)).otherwise(label)
    centres = ratings.where(F.col("movie_id").isin(picked)).select(
        label.alias("cluster"), "user_id", F.col("rating").alias("value")
    )
    return list(range(1, k + 1)), centres


def _nearest(
    ratings: DataFrame, norms: DataFrame, centres: DataFrame, clusters: list[int], cnorm: dict[int, float]
) -> DataFrame:
    """movie_id, cluster, distance against sparse centres."""
    # One row per user with a column per centre, so the join gives one row per rating.
    by_user = centres.groupBy("user_id").agg(
        *[F.coalesce(F.sum(F.when(F.col("cluster") == c, F.col("value"))), F.lit(0.0)).alias(f"c{c}") for c in clusters]
    )
    dots = (
        ratings.select("movie_id", "user_id", "rating")
        .join(by_user, "user_id")
        .groupBy("movie_id")
        .agg(*[F.sum(F.col("rating") * F.col(f"c{c}")).alias(f"d{c}") for c in clusters])
    )
    joined = norms.join(dots, "movie_id", "left")

    def dist(c: int) -> Column:
        sq = F.col("xx") - 2.0 * F.coalesce(F.col(f"d{c}"), F.lit(0.0)) + F.lit(cnorm[c])
        return F.sqrt(F.greatest(sq, F.lit(0.0)))

    best = F.array_min(F.array(*[F.struct(dist(c).alias("d"), F.lit(c).alias("c")) for c in clusters]))
    return joined.select(
        "movie_id", best["c"].cast("int").alias("cluster"), best["d"].alias("distance")
    )


def _centre_stats(centres: DataFrame) -> dict[int, float]:
    rows = centres.groupBy("cluster").agg(F.sum(F.col("value") * F.col("value")).alias("cc")).collect()
    return {r.cluster: float(r.cc) for r in rows}


def place_movies(current: DataFrame, centres: DataFrame, clusters: list[int]) -> DataFrame:
    """movie_id, cluster and distance of every rated movie against fixed centres."""
    norms = current.groupBy("movie_id").agg(F.sum(F.col("rating") * F.col("rating")).alias("xx"))
    return _nearest(current, norms, centres, clusters, _centre_stats(centres))


def _update(ratings: DataFrame, assignment: DataFrame) -> DataFrame:
    """Sparse means: per (cluster, user) the summed ratings divided by the cluster size."""
    sizes = assignment.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    sums = (
        ratings.select("movie_id", "user_id", "rating")
        .join(assignment.select("movie_id", "cluster"), "movie_id")
        .groupBy("cluster", "user_id")
        .agg(F.sum("rating").alias("total"))
    )
    return sums.join(sizes, "cluster").select(
        "cluster", "user_id", (F.col("total") / F.col("size")).alias("value")
    )


def vector_kmeans(
    current: DataFrame, k: int = 10, rounds: int = 5, seed: int = 31
) -> VectorKMeansRun:
    """``rounds`` assign-and-update rounds from the hashed start, then a final assignment."""
    spark = current.sparkSession
    ensure_checkpoint_dir(spark)
    ratings = (
        current.select("movie_id", "user_id", F.col("rating").cast("double").alias("rating"))
        .repartition("user_id")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    norms = ratings.groupBy("movie_id").agg(F.sum(F.col("rating") * F.col("rating")).alias("xx")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    clusters, centres = start_centres(ratings, k, seed)
    centres = centres.checkpoint()
    for _ in range(rounds):
        cnorm = _centre_stats(centres)
        live = [c for c in clusters if c in cnorm]
        assignment = _nearest(ratings, norms, centres, live, cnorm)
        centres = _update(ratings, assignment).checkpoint()
    cnorm = _centre_stats(centres)
    live = [c for c in clusters if c in cnorm]
    final = _nearest(ratings, norms, centres, live, cnorm)
    return VectorKMeansRun(final, centres, live)
