"""How well recommendations find the movie that each user turned to last.

The latest rating of every user with several is hidden and the others are learned from.  A
recommender is judged by the rank that it gives to the hidden movie among all those that the
user hasn't rated otherwise.  That rank follows from counting the better movies, so no ranking
of the catalogue is sorted or kept for any user.  Long vectors come first, so that a user is done
once no other movie can be better, or enough are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import global_row_number
from tessera.operators.recommend import SCORES, STRETCH, factor_blocks, stretches


def hide_latest(current: DataFrame) -> DataFrame:
    """``current`` with ``hidden``, true for the latest rating of each user with two or more.

    A rating without a time counts as the earliest; of equal times the larger movie id is later.
    """
    latest_first = Window.partitionBy("user_id").orderBy(F.desc_nulls_last("rated_at"), F.desc("movie_id"))
    several = F.lead("movie_id").over(latest_first).isNotNull()
    return current.withColumn("hidden", (F.row_number().over(latest_first) == 1) & several)


def count_better(users: np.ndarray, own: np.ndarray, hidden: np.ndarray, rated: list[np.ndarray], ids: np.ndarray, factors: np.ndarray, enough: float = np.inf, stretch: int = STRETCH) -> np.ndarray:
    """How many movies rank before each user's ``hidden`` one, whose score is ``own``.

    Counting ends where movies are too short to reach that score, and for users with ``enough`` better ones.
    """
    better, limit = np.zeros(len(users), np.int64), own.copy()
    for rows, part, scores in stretches(users, rated, ids, factors, limit, stretch):
        mine = own[rows, None]
        better[rows] += ((scores > mine) | ((scores == mine) & (ids[part] < hidden[rows, None]))).sum(axis=1)
        limit[better >= enough] = np.inf
    return better


def better_movies(block, enough: float):
    """mapInPandas function: how many movies of a broadcast block rank before each user's hidden one, as far as ``enough``."""

    def count(batches):
        ids, factors = block.value
        step = max(1, SCORES // min(STRETCH, len(ids)))
        for people in (batch.iloc[i : i + step] for batch in batches for i in range(0, len(batch), step)):
            users, hidden = np.stack(people["factors"]), people["movie_id"].to_numpy()
            own = np.zeros(len(people))
            for x, y in zip(users.T, np.stack(people["movie_factors"]).T):
                own += x * y
            yield pd.DataFrame({"user_id": people["user_id"], "better": count_better(users, own, hidden, list(people["rated"]), ids, factors, enough)})

    return count


def factor_ranks(train: DataFrame, hidden: DataFrame, users: DataFrame, items: DataFrame, max_block: int = 500_000, n: int | None = None) -> DataFrame:
    """user_id and rank of the ``hidden`` movie by dot product; users whose hidden movie has no factors are left out.

    With ``n``, ranks are exact up to ``n``; of the others it is only settled that they are larger.
    """
    rated = train.groupBy("user_id").agg(F.collect_list("movie_id").alias("rated"))
    people = hidden.select("user_id", "movie_id").join(items.select(F.col("id").alias("movie_id"), F.col("factors").alias("movie_factors")), "movie_id")
    people = people.join(users.withColumnRenamed("id", "user_id"), "user_id").join(rated, "user_id")
    counted = None
    for block in factor_blocks(items, max_block):
        part = people.mapInPandas(better_movies(block, n or np.inf), "user_id long, better long")
        counted = part if counted is None else counted.unionByName(part)
    return counted.groupBy("user_id").agg((F.sum("better") + 1).alias("rank"))


def popularity_ranks(train: DataFrame, hidden: DataFrame) -> DataFrame:
    """user_id and rank of the ``hidden`` movie by number of ratings: its place among all movies, less those before it that the user rated."""
    counts = train.groupBy("movie_id").agg(F.count("*").alias("ratings"))
    places = global_row_number(counts, [F.desc("ratings"), F.asc("movie_id")], "place").select("movie_id", "place")
    wanted = hidden.join(places, "movie_id").select("user_id", F.col("place").alias("wanted"))
    rated = train.select("user_id", "movie_id").join(places, "movie_id").select("user_id", "place")
    before = F.count(F.when(F.col("place") < F.col("wanted"), 1))
    return wanted.join(rated, "user_id").groupBy("user_id", "wanted").agg(before.alias("before")).select("user_id", (F.col("wanted") - F.col("before")).alias("rank"))


def hit_rates(hidden: DataFrame, ranks: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """method, users, hits, hit_rate, mrr for the ranks of each method; a hit is a rank up to ``n``."""
    users = hidden.select(F.count("*")).scalar()
    rows = None
    for method, found in ranks.items():
        best = found.where(F.col("rank") <= n)
        row = best.agg(F.count("*").alias("hits"), F.coalesce(F.sum(1 / F.col("rank")), F.lit(0.0)).alias("total"))
        row = row.select(F.lit(method).alias("method"), users.alias("users"), "hits", (F.col("hits") / users).alias("hit_rate"), (F.col("total") / users).alias("mrr"))
        rows = row if rows is None else rows.unionByName(row)
    return rows


def model_errors(hidden: DataFrame, users: DataFrame, items: DataFrame, parts: list[slice]) -> DataFrame:
    """model (its place in ``parts``), scored, rmse over the ``hidden`` ratings whose movie has factors, in one pass for all models."""
    pairs = hidden.select("user_id", "movie_id", "rating").join(users.select(F.col("id").alias("user_id"), F.col("factors").alias("x")), "user_id")
    pairs = pairs.join(items.select(F.col("id").alias("movie_id"), F.col("factors").alias("y")), "movie_id")
    errors = []
    for part in parts:
        guess = sum((F.col("x")[f] * F.col("y")[f] for f in range(part.start, part.stop)), F.lit(0.0))
        errors.append(F.sqrt(F.avg((F.col("rating") - guess) ** 2)))
    found = pairs.agg(F.count("*").alias("scored"), F.array(*errors).alias("errors"))
    return found.select("scored", F.posexplode("errors").alias("model", "rmse")).select("model", "scored", "rmse")
