"""Readers for plain-text inputs.

* points: a header line, then ``id x y`` split on any single white-space
  character (extra fields ignored); LF, CRLF and bare-CR line ends all work.
* posts: JSON lines, parsed exactly like the captured post table.
* seeds: one post id per line, an optional trailing comma, cluster = line number.
* item matrix: ``id v1 v2 ... vn`` split on single spaces, no header.
* ratings ``user::item::rating[::...]`` and catalogue ``id::title::genres`` lines,
  parsed like the raw tables.

Text lines get a ``line_no`` from ``monotonically_increasing_id``, which rises in
file order within a file, so "lowest line wins" rules keep their meaning.
Numbers that do not parse raise (ANSI casts) instead of becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import ASCII_WS_CLASS
from tessera.sources import movie_lines as ml
from tessera.sources import rating_lines as rl
from tessera.sources import tweet_lines as tl


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )


def read_points_file(spark: SparkSession, path: str) -> DataFrame:
    """point_id, x, y from a header-led text file of white-space separated fields."""
    lines = (
        spark.read.schema("line string")
        .option("header", True)
        .option("sep", "\u0001")
        .option("quote", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    parts = lines.where(F.col("line").isNotNull() & (F.col("line") != "")).select(
        F.split("line", ASCII_WS_CLASS, -1).alias("p")
    )
    return parts.select(
        F.col("p")[0].cast("bigint").alias("point_id"),
        F.col("p")[1].cast("double").alias("x"),
        F.col("p")[2].cast("double").alias("y"),
    )


def read_posts_file(spark: SparkSession, path: str) -> DataFrame:
    """tweet_id, text, created_at, line_no from JSON lines (first capture of an id wins)."""
    return tl.tweets(_numbered_lines(spark, path))


def read_seed_file(spark: SparkSession, path: str, k: int) -> DataFrame:
    """cluster, tweet_id for the first k lines of a seed list; fewer than k lines is an error."""
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.posexplode(F.split("value", r"\r\n|\r|\n", -1)).alias("pos", "raw"))
    ids = lines.select(
        "pos", F.regexp_replace(F.btrim("raw"), ",$", "").alias("digits")
    ).where(F.col("digits") != "")
    top = ids.where(F.col("pos") < k).select(
        (F.col("pos") + 1).cast("int").alias("cluster"), F.col("digits").cast("bigint").alias("tweet_id")
    )
    count = top.select(F.count(F.lit(1))).scalar()
    short = F.raise_error(F.lit(f"seed file {path} holds fewer than {k} seeds"))
    return top.where(F.coalesce(F.when(count < k, short.cast("boolean")), F.lit(True)))


def read_item_matrix(spark: SparkSession, path: str) -> DataFrame:
    """id, features: one dense vector per line; ragged rows raise."""
    parts = spark.read.text(path).where(F.col("value") != "").select(F.split("value", " ", -1).alias("p"))
    rows = parts.select(
        F.col("p")[0].cast("bigint").alias("id"),
        F.slice("p", 2, F.size("p") - 1).cast("array<double>").alias("features"),
    )
    width = rows.select(F.max(F.size("features"))).scalar()
    ragged = F.raise_error(F.lit(f"item matrix {path} has rows of different lengths"))
    return rows.select(
        "id",
        F.when(F.size("features") == width, F.col("features")).otherwise(ragged.cast("array<double>")).alias(
            "features"
        ),
    )


def read_ratings_file(spark: SparkSession, path: str) -> DataFrame:
    """Typed ratings from ``user::item::rating[::time]`` lines (rejected lines dropped)."""
    return rl.valid_ratings(_numbered_lines(spark, path))


def read_catalogue_file(spark: SparkSession, path: str) -> DataFrame:
    """The catalogue from ``id::title::genres`` lines."""
    return ml.catalogue(_numbered_lines(spark, path))
