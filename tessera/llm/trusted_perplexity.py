"""Quality by perplexity under a modified Kneser-Ney model of trusted text.

The model is an interpolated character 5-gram model.  Its counts, continuation counts,
discounts and back-off weights are joins and aggregations over n-gram tables, whose keys
pack five 12-bit symbols, so that a context or a shorter n-gram is a shift or a mask
away.  The finished table is cut into shards of bounded size by the symbol before the
predicted one; each shard meets every document and adds its part of the log-probability.

A document is kept if its perplexity is not above a high quantile, taken for its language
over trusted documents that the counts never saw.  Texts that are null or empty have no
perplexity and are not kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import blocks, map_texts, stored

ORDER = 5
BITS = 12
SYMBOLS = 1 << BITS


def symbols(text: str) -> np.ndarray:
    """Symbols of a text; code points from 4,096 on share symbols, and 0 only pads."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    return np.where(points < SYMBOLS, np.maximum(points, 1), 0x800 + points % 0x800)


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The 5-gram that ends at each character of the texts, and the index of its text."""
    pad = np.zeros(ORDER - 1, np.int64)
    parts = [symbols(t) for t in texts]
    data = np.concatenate([x for p in parts for x in (pad, p)] or [pad])
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    grams = data.copy()
    for back in range(1, ORDER):
        grams[back:] |= data[:-back] << BITS * back
    return grams[data > 0], owner


def count_ngrams(docs: DataFrame, text: str) -> DataFrame:
    """Columns gram and n: every 5-gram of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, text):
                grams, n = np.unique(windows([t or "" for t in part.column(text).to_pylist()])[0], return_counts=True)
                yield pa.RecordBatch.from_pydict({"gram": grams, "n": n})

    return docs.select(text).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def discounts(counts: DataFrame) -> list[float]:
    """The three discounts of a table of counts, from how many n-grams occur one to four times."""
    seen = {row["n"]: row["count"] for row in counts.where("n <= 4").groupBy("n").count().collect()}
    n1, n2, n3, n4 = (seen.get(k, 0) for k in range(1, 5))
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    ratios = (n2 / n1 if n1 else 0.5, n3 / n2 if n2 else 0.5, n4 / n3 if n3 else 0.5)
    return [min(max(k - (k + 1) * y * ratio, 0.1), k - 0.1) for k, ratio in enumerate(ratios, 1)]


def kneser_ney(spark: SparkSession, trusted: DataFrame, text: str) -> DataFrame:
    """The model as one table: ``key`` is an n-gram with its length above its symbols, ``log_p`` its
    interpolated log-probability and ``log_rest`` the log weight it leaves, as a context, to shorter ones.
    """
    tables = {ORDER: stored(count_ngrams(trusted, text), spark, "ngram-counts")}
    for k in range(ORDER - 1, 0, -1):
        shorter = tables[k + 1].select(F.col("gram").bitwiseAND((1 << BITS * k) - 1).alias("gram"))
        tables[k] = shorter.groupBy("gram").agg(F.count("*").alias("n"))
    lower, parts = None, []
    for k in range(1, ORDER + 1):
        cut = discounts(tables[k])
        discount = F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
        counts = tables[k].select("gram", "n", discount.alias("cut"), F.shiftright("gram", BITS).alias("context"))
        contexts = counts.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("rest"))
        joined = counts.join(contexts, "context").withColumn("suffix", F.col("gram").bitwiseAND((1 << BITS * (k - 1)) - 1))
        if lower is None:
            below = F.lit(1 / SYMBOLS)
        else:
            joined, below = joined.join(lower.select(F.col("gram").alias("suffix"), F.col("p").alias("below")), "suffix"), F.col("below")
        lower = stored(joined.select("gram", ((F.col("n") - F.col("cut")) / F.col("total") + F.col("rest") * below).alias("p")), spark, "ngram-model")
        parts.append(lower.select((F.col("gram") + (k << BITS * ORDER)).alias("key"), F.log("p").alias("log_p"), F.lit(None).cast("double").alias("log_rest")))
        parts.append(contexts.select((F.col("context") + (k - 1 << BITS * ORDER)).alias("key"), F.lit(None).cast("double"), F.log("rest")))
    model = parts[0]
    for part in parts[1:]:
        model = model.union(part)
    return stored(model.groupBy("key").agg(F.max("log_p").alias("log_p"), F.max("log_rest").alias("log_rest")), spark, "ngram-table")


class Shard:
    """N-grams in an open-addressing table, looked up many at a time."""

    def __init__(self, table: pa.Table):
        keys = table["key"].to_numpy()
        self.shift = 64 - max(4, int(2 * len(keys)).bit_length())
        self.keys = np.full(1 << 64 - self.shift, -1, np.int64)
        self.rows = np.zeros(len(self.keys), np.int32)
        left, slots = np.arange(len(keys)), self.slots(keys)
        while len(left):
            free = self.keys[slots] < 0
            self.rows[slots[free]] = left[free]
            won = free & (self.rows[slots] == left)
            self.keys[slots[won]] = keys[left[won]]
            left, slots = left[~won], (slots[~won] + 1) % len(self.keys)
        # The last value of each stands for a key that isn't there.
        self.log_p, self.log_rest = (np.append(np.nan_to_num(table[c].to_numpy().astype(float), nan=missing), missing) for c, missing in (("log_p", 1.0), ("log_rest", 0.0)))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(self.shift)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or -1."""
        slots = self.slots(keys)
        there = self.keys[slots]
        rows = np.where(there == keys, self.rows[slots], -1)
        left = np.flatnonzero((there != keys) & (there >= 0))
        while len(left):
            slots[left] = (slots[left] + 1) % len(self.keys)
            there = self.keys[slots[left]]
            hit = there == keys[left]
            rows[left[hit]] = self.rows[slots[left[hit]]]
            left = left[~hit & (there >= 0)]
        return rows

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        """Log-probability of the last symbol of each 5-gram after the others."""
        total, open_ = np.zeros(len(grams)), np.arange(len(grams))
        for k in range(ORDER, 0, -1):
            part = grams[open_] & (1 << BITS * k) - 1
            rows = self.find(part + (k << BITS * ORDER))
            known = self.log_p[rows] <= 0
            total[open_[known]] += self.log_p[rows[known]]
            open_, part = open_[~known], part[~known]
            rows = self.find((part >> BITS) + (k - 1 << BITS * ORDER))
            total[open_] += self.log_rest[rows]
        total[open_] -= np.log(SYMBOLS)
        return total


def shards(model: DataFrame, most_rows: int) -> Iterator[tuple[int, int, pa.Table]]:
    """The model in parts of about ``most_rows`` n-grams; each has all that follows some symbols."""
    parts = -(-model.count() // most_rows) or 1
    length = F.shiftright("key", BITS * ORDER)
    # An n-gram serves its next-to-last symbol as a probability and its last one as a context.
    before, last = (F.shiftright("key", BITS * n).bitwiseAND(SYMBOLS - 1) % parts for n in (1, 0))
    for part in range(parts):
        yield part, parts, model.where((length < 2) | (before == part) | (last == part)).toArrow()


def add_perplexity(docs: DataFrame, model: DataFrame, text: str = "text", most_rows: int = 4_000_000) -> DataFrame:
    """``docs`` with perplexity per character; null for texts that are null or empty."""
    spark, partial = docs.sparkSession, []
    for part, parts, table in shards(model, most_rows):
        shard = spark.sparkContext.broadcast(table)

        def start(part: int = part, parts: int = parts, shard=shard):
            ready = Shard(shard.value)

            def score(texts: list[str | None]) -> list[list]:
                grams, owner = windows([t or "" for t in texts])
                if parts > 1:
                    mine = (grams >> BITS & SYMBOLS - 1) % parts == part
                    grams, owner = grams[mine], owner[mine]
                return [np.bincount(owner, ready.log_probability(grams), len(texts))]

            return score

        partial.append(f"log_p_{part}")
        docs = map_texts(docs, text, {partial[-1]: "double"}, start)
    length = F.length(text)
    total = sum((F.col(c) for c in partial[1:]), F.col(partial[0]))
    return docs.withColumn("perplexity", F.when(length > 0, F.exp(-total / length))).drop(*partial)


def perplexity_limits(scored: DataFrame, lang: str, quantile: float) -> dict[str | None, float]:
    """The quantile of perplexity for each language, and under None for all together.

    A language with too few documents for the quantile to leave one out gets at least the
    limit of all together, so that one or two easy texts don't set it.
    """
    limit = F.percentile_approx("perplexity", quantile, 10_000).alias("limit")
    rows = scored.where(F.col(lang).isNotNull() & F.col("perplexity").isNotNull()).groupBy(F.col(lang).alias("lang")).agg(limit, F.count("*").alias("n")).collect()
    overall = scored.agg(limit).first()["limit"]
    limits = {row["lang"]: row["limit"] if row["n"] * (1 - quantile) >= 1 else max(row["limit"], overall) for row in rows}
    return limits | {None: float("inf") if overall is None else overall}


def judge_quality(
    spark: SparkSession,
    docs: DataFrame,
    trusted: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    quantile: float = 0.98,
) -> DataFrame:
    """``docs`` with perplexity, its limit and kept.

    Three quarters of ``trusted`` (rows with the columns of ``docs``) train the model; the rest sets
    each language's limit: that quantile of its perplexity.  A higher one would be set by a few
    odd trusted texts and let much repetitive text pass.  A language without trusted documents
    gets the limit of all together.
    """
    fold = F.pmod(F.xxhash64(doc_id, text), F.lit(4))
    model = kneser_ney(spark, trusted.where(fold > 0), text)
    limits = perplexity_limits(add_perplexity(trusted.where(fold == 0).select(lang, text), model, text), lang, quantile)
    limit: Column = F.lit(limits.pop(None))
    for one, value in limits.items():
        limit = F.when(F.col(lang) == one, value).otherwise(limit)
    scored = add_perplexity(docs, model, text).withColumn("perplexity_limit", limit)
    return scored.withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("perplexity_limit"), F.lit(False)))
