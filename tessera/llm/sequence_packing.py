"""Packing tokenized documents into fixed-length sequences by repeated length patterns.

The number of sequences of a corpus depends only on its histogram of lengths.  All
patterns of up to three lengths that fill a sequence exactly are listed, non-negative
least squares finds how often to repeat each so that together they use up the
histogram, the counts are rounded down, and what is left is packed best fit, longest
first.  This plan has a fixed size whatever the corpus holds; the documents then take
their places in it by their rank among the documents of the same length.

Null and empty texts are documents of one token, the end mark.
"""

from __future__ import annotations

import base64
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import blocks, stored

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}
DOCUMENT_END = 2

Pattern = tuple[tuple[int, int], ...]  # (length, times) of what one sequence holds


def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file; its one special string inside a text becomes its id."""
    with open(ranks_file, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


def cut_documents(docs: DataFrame, ranks_file: str, size: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of each document: a text of more than ``size`` tokens is cut so that only its first piece is shorter."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_file)
        for batch in batches:
            for part in blocks(batch, "text"):
                rows = []
                for key, value in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = np.append(encoding.encode_to_numpy(value or "", allowed_special="all"), DOCUMENT_END).astype("<u4")
                    first = (len(ids) - 1) % size + 1
                    for piece, end in enumerate(range(first, len(ids) + 1, size)):
                        start = max(0, end - size)
                        start = start if piece else 0
                        rows.append((key, piece, start, end - start, crc32(ids[start:end].tobytes())))
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                columns = dict(zip(names, map(list, zip(*rows))))
                kinds = [part.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(columns[n], k) for n, k in zip(names, kinds)], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def exact_patterns(lengths: list[int], size: int) -> list[Pattern]:
    """All ways to fill ``size`` with one to three of ``lengths``."""
    there = set(lengths)
    found = [(size,)] if size in there else []
    for a in sorted(there, reverse=True):
        if size - a <= a and size - a in there:
            found.append((a, size - a))
        for b in there:
            c = size - a - b
            if c <= b <= a and c in there:
                found.append((a, b, c))
    return [tuple(Counter(p).items()) for p in found]


def fit_repeats(patterns: list[Pattern], counts: dict[int, int], sweeps: int = 12) -> list[float]:
    """Non-negative least squares by coordinate descent: repeats of each pattern that best use up ``counts``."""
    left = defaultdict(float, counts)
    repeats = [0.0] * len(patterns)
    norms = [sum(k * k for _, k in p) for p in patterns]
    for _ in range(sweeps):
        for j, pattern in enumerate(patterns):
            step = sum(k * left[n] for n, k in pattern) / norms[j]
            step = max(step, -repeats[j])
            if step:
                repeats[j] += step
                for n, k in pattern:
                    left[n] -= k * step
    return repeats


def pack_best_fit(left: dict[int, int], size: int) -> list[tuple[Pattern, int]]:
    """Best fit, longest first, for whole groups of equal lengths at a time."""
    open_: dict[int, list[list]] = defaultdict(list)  # free space -> [pattern, how many sequences]
    for length in sorted((n for n, c in left.items() if c > 0), reverse=True):
        rest = left[length]
        for space in [*sorted(s for s in open_ if length <= s), size]:
            groups = open_.pop(space, []) if space < size or rest else []
            if space == size:
                groups = [[(), -(-rest // (size // length))]]
            most = space // length
            for pattern, n in groups:
                full = min(n, rest // most)
                rest -= full * most
                some = rest if n > full else 0
                rest -= some
                for times, k in ((most, full), (some, 1 if some else 0), (0, n - full - (1 if some else 0))):
                    if k:
                        open_[space - times * length].append([(*pattern, (length, times)) if times else pattern, k])
            if not rest:
                break
    return [(pattern, n) for groups in open_.values() for pattern, n in groups if pattern]


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[Pattern, int]]:
    """Patterns and repeats that together hold exactly ``counts`` documents of each length."""
    patterns = exact_patterns([n for n, c in counts.items() if c], size)
    left, plan = Counter(counts), []
    fitted = fit_repeats(patterns, counts)
    for wanted in ([int(x) for x in fitted], [None] * len(patterns)):
        # First the fitted repeats, rounded down; then whatever still fills a sequence exactly.
        for pattern, n in zip(patterns, wanted):
            most = min(left[length] // k for length, k in pattern)
            n = most if n is None else min(n, most)
            if n:
                plan.append((pattern, n))
                left.subtract({length: k * n for length, k in pattern})
    return plan + pack_best_fit(left, size)


def place_pieces(pieces: DataFrame, plan: list[tuple[Pattern, int]], buckets: int = 1024) -> DataFrame:
    """``pieces`` with sequence_id and offset.

    A piece's rank among those of its length is its rank in a hashed bucket plus the sizes
    of the buckets before, so no length, however common, is ordered in one task.
    """
    starts: dict[int, int] = defaultdict(int)
    slots, sequence = [], 0
    for pattern, n in plan:
        offset = 0
        for length, times in pattern:
            for _ in range(times):
                slots.append((length << 44 | starts[length], sequence - starts[length], offset))
                starts[length] += n
                offset += length
        sequence += n
    keys, bases, offsets = np.array(sorted(slots), np.int64).reshape(-1, 3).T.copy()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() << 44 | rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(bases[at] + rank), pa.array(offsets[at])], names=[*batch.schema.names[:-1], "sequence_id", "offset"]
            )

    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "start", "ids_crc32")
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("length", "bucket").count().select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ranked = pieces.withColumn("place", F.row_number().over(within)).join(sizes, ["length", "bucket"])
    ranked = ranked.select(*columns, (F.col("before") + F.col("place") - 1).alias("rank"))
    kind = pieces.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def pack_documents(spark: SparkSession, docs: DataFrame, ranks_file: str, size: int = 1024, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``size`` tokens."""
    pieces = stored(cut_documents(docs, ranks_file, size, doc_id, text), spark, "token-pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    return place_pieces(pieces, plan_sequences(counts, size))
