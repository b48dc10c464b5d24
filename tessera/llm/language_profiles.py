"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams (one to three letters, a blank at
word edges) of a language in order of frequency.  A document gets a profile in the
same way, and belongs to the language whose profile is nearest by out-of-place
distance: the sum, over the document's n-grams, of how far each has moved in rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import blocks, map_texts

PROFILE_SIZE = 300
UNDETERMINED = "und"


@cache
def _letter_codes() -> np.ndarray:
    """A 10-bit code per code point: 0 for what isn't a letter; letters beyond U+024F share codes."""
    points = np.arange(0x110000, dtype=np.uint32)
    codes = np.where(points < 0x250, points, 0x250 + (points * np.uint32(2654435761) >> np.uint32(16)) % 0x1B0)
    letters = np.fromiter((0xD800 <= p < 0xE000 or chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
    return np.where(letters, codes, 0).astype(np.uint32)


def ngrams(text: str | None) -> np.ndarray:
    """The n-grams of a text as sorted codes with repeats: the length in the top two bits, ten bits a letter."""
    codes = _letter_codes()[np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)]
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
    codes = codes[(codes > 0) | np.concatenate([[True], codes[:-1] > 0])]
    pairs = codes[:-1] << 10 | codes[1:]
    triples = pairs[:-1] << 10 | codes[2:]
    return np.sort(np.concatenate([codes[codes > 0], pairs | 1 << 30, triples | 2 << 30]))


def counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of a sorted array and how often each occurs."""
    starts = np.flatnonzero(np.concatenate([grams[:1] == grams[:1], grams[1:] != grams[:-1]]))
    return grams[starts], np.diff(np.append(starts, len(grams)))


def ranked(grams: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties by code."""
    values, counts = counted(grams)
    order = np.sort((np.int64(1 << 31) - counts) << 32 | values.astype(np.int64))
    return (order[:size] & 0xFFFFFFFF).astype(np.uint32)


def learn_profiles(docs: DataFrame, text: str, lang: str, key: Column, per_language: int = 20_000, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The profile of every language in ``lang``.

    Of each language about ``per_language`` documents are read at most, chosen by the
    hash of ``key``; rows with a null language or text teach nothing.
    """
    docs = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.abs(F.xxhash64(key) % 1_000_000).alias("draw"))
    sizes = docs.groupBy("lang").count().collect()
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for lang_, n in sizes for x in (lang_, min(1.0, per_language / n) * 1_000_000)])
    sample = docs.where(F.col("draw") < share[F.col("lang")]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                langs = np.array(part.column("lang").to_pylist(), object)
                texts = part.column("text").to_pylist()
                for one in sorted(set(langs)):
                    values, counts = counted(np.sort(np.concatenate([ngrams(texts[i]) for i in np.flatnonzero(langs == one)])))
                    yield pa.RecordBatch.from_pydict({"lang": [one] * len(values), "gram": values.astype(np.int64), "n": counts.astype(np.int64)})

    counts = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in counts.withColumn("rank", rank).where(F.col("rank") <= size).orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text", size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with lang_pred and score for each whole text.

    ``score`` is 1 minus the distance over the largest possible one.  A text that is null
    or has no letter gets ``und`` and 0, as does every text if there are no profiles.
    """
    langs = sorted(profiles)
    known = np.unique(np.concatenate([np.zeros(1, np.uint32), *[np.array(p, np.uint32) for p in profiles.values()]]))
    places = np.full((len(known), len(langs)), -1, np.int32)
    for j, one in enumerate(langs):
        places[np.searchsorted(known, np.array(profiles[one], np.uint32)), j] = np.arange(len(profiles[one]))

    def nearest(value: str | None) -> tuple[str, float]:
        grams = ngrams(value)
        if not len(grams) or not langs:
            return UNDETERMINED, 0.0
        own = ranked(grams, size)
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        rank = np.where((known[at] == own)[:, None], places[at], -1)
        moved = np.where(rank < 0, size, np.abs(rank - np.arange(len(own))[:, None])).sum(0)
        best = int(moved.argmin())
        return langs[best], 1 - float(moved[best]) / (size * len(own))

    return map_texts(docs, text, {"lang_pred": "string", "score": "double"}, lambda: lambda texts: [list(x) for x in zip(*map(nearest, texts))])
