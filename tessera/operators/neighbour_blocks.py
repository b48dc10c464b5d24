"""The best-correlated movies among those with common raters, without a table of all pairs.

Movies are numbered by their raters, the most rated first, and dealt into blocks.  A block gets the
ratings of each user who rated one of its movies, up to the last of these, so every pair of movies
meets in the block of the less rated one.  A movie that nearly everybody rated thus costs its block
almost nothing.  A block adds up the products of its pairs a stretch at a time and keeps the best
neighbours of every movie; only these leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.als_blocks import block_numbers, first_rows

#: Ratings that a block gets, and products that it works out at once.
BLOCK_RATINGS, PRODUCTS = 32_000_000, 4_000_000

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]  # movie, neighbour, score


def pair_sums(places: np.ndarray, ratings: np.ndarray, starts: np.ndarray, own: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (movie * ``width`` + earlier movie) in order, and the sums of their products over all users.

    ``starts`` has the first rating of each user and ``own`` the ratings of the block's movies.
    """
    own = own[np.argsort(places[own], kind="stable")]
    first = starts[np.searchsorted(starts, own, side="right") - 1]
    counts = own - first
    ends = np.cumsum(counts)
    keys, sums, start = np.zeros(0, np.int64), np.zeros(0), 0
    while start < len(own):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] - counts[start] + PRODUCTS, side="right")))
        rows, n = own[start:stop], counts[start:stop]
        other = np.arange(n.sum()) + np.repeat(first[start:stop] - np.cumsum(n) + n, n)
        keys = np.concatenate([keys, np.repeat(places[rows] * np.int64(width), n) + places[other]])
        sums = np.concatenate([sums, np.repeat(ratings[rows], n) * ratings[other]])
        if len(keys):
            order = np.argsort(keys, kind="stable")
            firsts = first_rows(keys[order])
            keys, sums = keys[order][firsts], np.add.reduceat(sums[order], firsts)
        # The last movie may go on in the next stretch.
        cut = len(keys) if stop == len(own) else int(np.searchsorted(keys, places[rows[-1]] * np.int64(width)))
        if cut:
            yield keys[:cut], sums[:cut]
        keys, sums, start = keys[cut:], sums[cut:], stop


def nth_best(scores: np.ndarray, firsts: np.ndarray, n: int) -> np.ndarray:
    """The ``n``-th highest score of each stretch that starts at ``firsts``, repeated for its rows; -inf if it has fewer."""
    left, sizes = scores.copy(), np.diff(firsts, append=len(scores))
    limit, found = np.full(len(firsts), np.inf), np.zeros(len(firsts), np.int64)
    for _ in range(n):
        top = np.maximum.reduceat(left, firsts)
        hit = left == np.repeat(top, sizes)
        limit = np.where(found < n, top, limit)
        found += np.add.reduceat(hit, firsts, dtype=np.int64)
        left[hit] = -np.inf
    return np.repeat(limit, sizes)


def best_pairs(pairs: Pairs, ids: np.ndarray, n: int) -> tuple[Pairs, np.ndarray]:
    """The ``n`` best neighbours of each movie, ties going to the lower id, and which of them are the ``n``-th."""
    movie, other, score = pairs
    order = np.lexsort((ids[other], -score, movie))
    movie = movie[order]
    firsts = first_rows(movie)
    rank = np.arange(len(movie)) - np.repeat(firsts, np.diff(firsts, append=len(movie)))
    kept = rank < n
    return (movie[kept], other[order][kept], score[order][kept]), rank[kept] == n - 1


def co_rated_neighbours(ratings: DataFrame, movies: DataFrame, users: float, n: int, block_ratings: int = BLOCK_RATINGS) -> DataFrame:
    """movie_id, other, score: for every movie its ``n`` best among those with a common rater, and some more.

    ``movies`` has movie_id, place (from 1, the most rated first), sx and sxx; other movies are left out.
    """
    spark = ratings.sparkSession
    rated = F.sort_array(F.collect_list(F.struct("place", F.col("rating").cast("double").alias("rating")))).alias("rated")
    placed = ratings.join(movies.select("movie_id", F.col("place").cast("int")), "movie_id").groupBy("user_id").agg(rated).where(F.size("rated") > 1)
    lists = placed.select(F.col("rated.place").alias("places"), F.col("rated.rating").alias("ratings")).persist(StorageLevel.MEMORY_AND_DISK)
    tried = [spark.sparkContext.defaultParallelism << k for k in range(16)]
    size = F.size("places").cast("long")
    sent = lists.agg(*[F.sum(size * F.least(size, F.lit(b))) for b in tried]).first()
    blocks = next((b for b, total in zip(tried, sent) if (total or 0) <= b * block_ratings), tried[-1])
    numbers = block_numbers(spark, blocks)
    blocks = len(numbers)

    parts = F.explode(F.array_distinct(F.transform("places", lambda p: p % blocks))).alias("part")
    last = F.array_max(F.transform("places", lambda p, i: F.when(p % blocks == F.col("part"), i + 1).otherwise(0)))
    number = F.array(*map(F.lit, numbers))[F.col("part")].alias("block")
    dealt = lists.select("places", "ratings", parts).withColumn("last", last).where("last > 1").select(
        number, "part", F.slice("places", 1, F.col("last")).alias("places"), F.slice("ratings", 1, F.col("last")).alias("ratings")
    )
    known = movies.select(F.explode(F.array(*map(F.lit, numbers))).alias("block"), "place", "movie_id", "sx", "sxx")

    def search(people: pa.Table, catalogue: pa.Table) -> pa.Table:
        order = np.argsort(catalogue["place"].to_numpy())
        ids, sx, sxx = (np.concatenate([[0], catalogue[name].to_numpy()[order]]) for name in ("movie_id", "sx", "sxx"))
        root = np.sqrt(users * sxx - sx * sx)
        found: Pairs = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        if people.num_rows:
            sizes = np.concatenate([chunk.value_lengths() for chunk in people["places"].chunks]).astype(np.int64)
            places, values = (np.concatenate([chunk.flatten() for chunk in people[name].chunks]) for name in ("places", "ratings"))
            own = np.flatnonzero(places % blocks == people["part"][0].as_py())
            limits = np.full(len(ids), -np.inf)  # what a neighbour of each movie has to reach
            for keys, sums in pair_sums(places, values, np.cumsum(sizes) - sizes, own, len(ids)):
                movie, other = np.divmod(keys, len(ids))
                score = (users * sums - sx[movie] * sx[other]) / (root[movie] * root[other])
                near, back = score >= nth_best(score, first_rows(movie), n), score >= limits[other]
                both = (movie[near], other[back]), (other[near], movie[back]), (score[near], score[back])
                found, nth = best_pairs(tuple(np.concatenate([old, *new]) for old, new in zip(found, both)), ids, n)
                limits[found[0][nth]] = found[2][nth]
        return pa.table({"movie_id": ids[found[0]], "other": ids[found[1]], "score": found[2]})

    dealt = dealt.repartition(blocks, "block")
    return dealt.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(search, "movie_id long, other long, score double")
