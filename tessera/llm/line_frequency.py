"""Quality rules from words, symbols and repeats, and from lines that many documents of a host share.

Everything runs as DataFrame expressions.  One pass over the texts stores, for each
document, its counts and the hashes of its normalised lines; how often a line occurs
on its host, which lines are removed and what is left of a document then come from
that small table.

A null text has no words.  Rows with the same id and text get the same result.  Copies of
a text count once on a host, so they don't make its lines frequent.  A null host is a host
of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import stored

SPACE = "[ \\t-\\r]+"
WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text: its longest stretches without white space."""
    return F.array_remove(F.split(text, SPACE), "")


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of five words that the text holds at least twice."""

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda p, j: F.coalesce(F.least(F.lit(WINDOW), F.get(starts, j + 1) - p), F.lit(WINDOW)))
        return F.aggregate(reach, F.lit(0), lambda total, x: total + x)

    def starts_of_repeats(ordered: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(ordered, j)["h"] == x["h"], F.lit(False))
        repeats = F.filter(ordered, lambda x, j: same(x, j - 1) | same(x, j + 1))
        return F.array_sort(F.transform(repeats, lambda x: x["i"]))

    def count(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(bind(bind(ordered, starts_of_repeats), covered))

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW, bind(bind(hashes, windows), count)).otherwise(0)


def _lines(text: Column) -> Column:
    """Each line with a word: hash of its normal form, place and number of words."""

    def described(line: Column, i: Column) -> Column:
        words = words_of(F.lower(line))
        return bind(words, lambda w: F.struct(F.xxhash64(F.array_join(w, " ")).alias("line"), i.alias("pos"), F.size(w).alias("words")))

    return F.filter(F.transform(F.split(text, "\n"), described), lambda x: x["words"] > 0)


def profile(docs: DataFrame, doc_id: str, text: str, host: str) -> DataFrame:
    """One row per document with its counts and hashed lines; the only step that reads texts."""
    whole = F.coalesce(F.col(text), F.lit(""))
    worded = F.filter(F.split(whole, "\n"), lambda x: F.length(without(x, WHITE)) > 0)
    counts = bind(words_of(whole), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words")))
    return docs.select(
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        counts.alias("counts"),
        F.length(without(whole, WHITE)).cast("long").alias("word_chars"),
        (F.length(whole) - F.length(without(whole, SYMBOLS))).cast("long").alias("n_symbols"),
        bind(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _lines(whole).alias("lines"),
    )


def line_frequency_rules(
    spark: SparkSession,
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
    min_docs: int = 20,
    min_left: float = 0.3,
) -> DataFrame:
    """Counts and verdict of each document.

    A line is removed on a host where more than ``min_docs`` documents with different texts
    hold it, however large the host is.  A document is kept if it passes the base rules (ten words, at most a fifth of them in repeated windows) and at least the share
    ``min_left`` of its words is in lines that stay.  ``removed_lines`` lists the places of
    the removed lines, from 0; ``remove_lines`` applies them to the texts.
    """
    docs_profile = stored(profile(docs, doc_id, text, host), spark, "line-profile")
    lines = docs_profile.select("doc_id", "text_hash", "host", F.inline("lines"))
    frequent = (
        lines.groupBy("host", "line").agg(F.count_distinct("text_hash").alias("n_texts"))
        .where(F.col("n_texts") > min_docs)
        .select("host", "line")
    )
    removed = (
        lines.join(frequent, ["host", "line"])
        .groupBy("doc_id", "text_hash", "host")
        .agg(F.collect_set(F.struct("pos", "words")).alias("gone"))
        .select(
            F.col("doc_id").alias("r_id"), F.col("text_hash").alias("r_hash"), F.col("host").alias("r_host"),
            F.array_sort(F.transform("gone", lambda x: x["pos"])).alias("removed_lines"),
            F.aggregate("gone", F.lit(0), lambda total, x: total + x["words"]).alias("removed_words"),
        )
    )
    same = F.col("doc_id").eqNullSafe(F.col("r_id")) & (F.col("text_hash") == F.col("r_hash")) & (F.col("host") == F.col("r_host"))
    n_words, repeats = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    failed = (n_words < 10) | (100 * repeats > 20 * n_words)
    left = n_words - F.coalesce("removed_words", F.lit(0))
    return docs_profile.drop("lines").join(removed, same, "left").select(
        "doc_id", n_words.alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", repeats.alias("n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & (left >= min_left * n_words)).alias("kept"),
        F.coalesce("removed_words", F.lit(0)).cast("long").alias("n_removed_words"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
    )


def remove_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines at the places ``removed``."""

    def left(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")

    return bind(F.split(text, "\n"), left)
