"""Descriptive statistics over ratings and current ratings.

All of these are single grouped aggregations with map-side partial
aggregation, so skew on a popular movie or a heavy user is absorbed before
the shuffle.  Totals used as denominators are scalar subqueries, evaluated
once and handed to the projection, never a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.current import winner_key


def movie_rating_stats(current: DataFrame, catalogue: DataFrame) -> DataFrame:
    stats = current.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("mean"),
        F.stddev_samp("rating").alias("stddev"),
        F.min("rating").alias("min"),
        F.max("rating").alias("max"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"),
    )
    stats = stats.withColumn("stddev", F.when(F.col("n") > 1, F.col("stddev")))
    return stats.join(catalogue.select("movie_id", "title", "genres"), "movie_id", "left")


def genre_pieces(catalogue: DataFrame) -> DataFrame:
    """(movie_id, genre): the '|'-separated pieces of each entry, empty pieces dropped."""
    return (
        catalogue.select("movie_id", F.explode(F.split("genres", r"\|", -1)).alias("genre"))
        .where(F.col("genre") != "")
        .distinct()
    )


def genre_rating_stats(current: DataFrame, catalogue: DataFrame) -> DataFrame:
    per_movie = current.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )
    return (
        genre_pieces(catalogue)
        .join(per_movie, "movie_id")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("movies"),
            F.sum("n").alias("ratings"),
            (F.sum("total") / F.sum("n")).alias("mean"),
        )
    )


def user_activity_stats(current: DataFrame) -> DataFrame:
    """Per user: current ratings, valid lines (the sum of line counts), mean and time span."""
    cur = current.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("n_lines").alias("lines"),
        F.avg("rating").alias("mean"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"),
    )
    return cur.select("user_id", "n", "lines", "mean", "first_at", "last_at")


def rating_histogram(current: DataFrame) -> DataFrame:
    return current.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("count"))


def duplicate_rating_pairs(ratings: DataFrame) -> DataFrame:
    untimed = F.sum(F.col("rated_at").isNull().cast("long"))
    lines = F.count(F.lit(1))
    same_time = (untimed == lines) | (
        (untimed == 0) & (F.min("rated_at") == F.max("rated_at"))
    )
    return (
        ratings.groupBy("user_id", "movie_id")
        .agg(
            lines.alias("lines"),
            F.count_distinct("rating").alias("values"),
            ((F.min("rating") == F.max("rating")) & same_time).alias("identical"),
            F.min(winner_key()).alias("lo"),
            F.max(winner_key()).alias("hi"),
        )
        .where(F.col("lines") > 1)
        .select(
            "user_id",
            "movie_id",
            "lines",
            "values",
            "identical",
            F.col("lo.value").alias("first_rating"),
            F.col("hi.value").alias("last_rating"),
        )
    )


def movie_popularity_top(current: DataFrame, catalogue: DataFrame, n: int = 20) -> DataFrame:
    total = current.select(F.count(F.lit(1))).scalar()
    counts = current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"))
    top = counts.orderBy(F.desc("ratings"), F.asc("movie_id")).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("ratings"), F.asc("movie_id")))
    )
    return ranked.join(catalogue.select("movie_id", "title"), "movie_id", "left").select(
        F.col("rank").cast("int").alias("rank"),
        "movie_id",
        "ratings",
        (F.col("ratings") / total).alias("share"),
        "title",
    )


def rating_distinct_counts(spark, current: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Totals over the current ratings, whose ``n_lines`` add up to the number of valid lines."""
    movies = current.select("movie_id").distinct()
    uncatalogued = movies.join(catalogue.select("movie_id"), "movie_id", "left_anti")
    return spark.range(1).select(
        current.select(F.coalesce(F.sum("n_lines"), F.lit(0))).scalar().alias("lines"),
        current.select(F.count(F.lit(1))).scalar().alias("ratings"),
        current.select(F.count_distinct("user_id")).scalar().alias("users"),
        movies.select(F.count(F.lit(1))).scalar().alias("movies"),
        uncatalogued.select(F.count(F.lit(1))).scalar().alias("uncatalogued"),
    )


def user_rating_history(current: DataFrame, catalogue: DataFrame, user_id: int) -> DataFrame:
    mine = current.where(F.col("user_id") == F.lit(user_id))
    return mine.join(catalogue.select("movie_id", "title", "genres"), "movie_id", "left").select(
        "movie_id", "rating", "rated_at", "title", "genres"
    )


def request_coverage(requests: DataFrame, current: DataFrame) -> DataFrame:
    """How many requests the model can serve, and why the rest cannot be served."""
    distinct = requests.dropDuplicates(["request_id"])
    users = current.select(F.col("user_id").alias("u")).distinct().withColumn("has_u", F.lit(True))
    movies = current.select(F.col("movie_id").alias("m")).distinct().withColumn("has_m", F.lit(True))
    flagged = (
        distinct.join(users, distinct.user_id == users.u, "left")
        .join(movies, distinct.movie_id == movies.m, "left")
        .select(
            (F.col("user_id").isNull() | F.col("movie_id").isNull()).alias("null_key"),
            (F.col("user_id").isNotNull() & F.col("has_u").isNull()).alias("unknown_user"),
            (F.col("movie_id").isNotNull() & F.col("has_m").isNull()).alias("unknown_movie"),
            (F.col("has_u").isNotNull() & F.col("has_m").isNotNull()).alias("servable"),
        )
    )
    total_rows = requests.select(F.count(F.lit(1))).scalar()
    return flagged.agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.col("null_key").cast("long")).alias("null_key"),
        F.sum(F.col("unknown_user").cast("long")).alias("unknown_user"),
        F.sum(F.col("unknown_movie").cast("long")).alias("unknown_movie"),
        F.sum(F.col("servable").cast("long")).alias("servable"),
    ).select(
        "requests",
        (total_rows - F.col("requests")).alias("retries"),
        F.coalesce("null_key", F.lit(0)).alias("null_key"),
        F.coalesce("unknown_user", F.lit(0)).alias("unknown_user"),
        F.coalesce("unknown_movie", F.lit(0)).alias("unknown_movie"),
        F.coalesce("servable", F.lit(0)).alias("servable"),
    )


def approx_distinct_raters(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct users per movie by HyperLogLog++ (relative standard deviation ``rsd``).

    One fixed-size sketch per movie, merged map-side, so a movie rated by a third of
    all users costs the same memory as any other.
    """
    return ratings.groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("raters")
    )


def approx_rating_median(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact rating count and an approximate median per movie.

    ``percentile_approx`` returns a value that occurs in the data with rank error
    at most n / accuracy, from a bounded-size quantile summary per movie.
    """
    return current.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rating", 0.5, accuracy).alias("median"),
    )
