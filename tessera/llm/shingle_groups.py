"""Near-duplicate documents by a grouped prefix join on word shingles.

Two sets that are similar enough share one of their first shingles in any order that all
documents use: the prefix.  The order puts shingles of many documents
last, so passages that unrelated documents share seldom bring them together.

Documents with equal sets are one set from the start, and sets with equal prefixes and
sizes form a group that joins as one.  A first round links every group to its best partner,
which settles most copies; a second round takes every pair of groups that shares a prefix
shingle and is still in different components, so no link between components is lost.
Candidates are expanded to their members and verified on whole sets.  Where many groups
meet at one shingle they form a crowd, whose pairs are compared within tiles of bounded
size that only hand on the links that connect something.

Documents without words, null texts included, link with nothing.  Rows without an id take
part, but give no component its id.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import blocks, discard, rows_near, stored
from tessera.llm.components import connected_components, local_components
from tessera.llm.shingles import shingle_sets

#: Shingles fall into 2 ** SLOT_BITS slots when their documents are counted; 16 bits of a slot lie within a bucket.
SLOT_BITS = 28
BUCKETS = 1 << SLOT_BITS - 16
#: Shingles gathered before a task hands on their slots.
FLUSH = 1 << 21

#: Groups that may meet at one shingle before they are compared as a crowd, and sets in a block of a crowd.
CROWD, BLOCK = 16, 512


def slots_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.uint32)


def bit(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return bits[places >> 3] >> (places & 7).astype(np.uint8) & 1 > 0


def shingle_spread(docs: DataFrame, words: int, least: int = 16) -> tuple[list[bytes], list[bytes]]:
    """Two bit maps over slots, each as compressed buckets: those that two or more documents hit, and those that many hit.

    Many means over ``least`` documents and over four times the mean.  The maps only steer the
    order and drop shingles that can't meet another; their size is fixed.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def flush() -> pa.RecordBatch:
            slots = np.sort(np.concatenate([np.zeros(0, np.uint32), *held]))
            edges = np.searchsorted(slots >> 16, np.arange(BUCKETS + 1))
            low = (slots & 0xFFFF).astype(np.uint16)
            return pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS, dtype=np.int32), "slots": [low[a:b].tobytes() for a, b in zip(edges, edges[1:])]})

        for batch in batches:
            for part in blocks(batch, "text"):
                sets = shingle_sets(part.column("text").to_pylist(), words)
                held += map(slots_of, sets)
                n += sum(map(len, sets))
                if n >= FLUSH:
                    yield flush()
                    held, n = [], 0
        if n:
            yield flush()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, counts = None, np.zeros(1 << 16, np.int64)

        def packed(hits: np.ndarray) -> bytes:
            return zlib.compress(np.packbits(hits, bitorder="little").tobytes(), 1)

        def total() -> pa.RecordBatch:
            many = counts > max(least, 4 * counts.mean())
            return pa.RecordBatch.from_pydict({"bucket": np.array([bucket], np.int32), "shared": [packed(counts > 1)], "common": [packed(many)]})

        for batch in batches:
            for own, slots in zip(batch.column("bucket").to_pylist(), batch.column("slots").to_pylist()):
                if own != bucket and bucket is not None:
                    yield total()
                    counts[:] = 0
                bucket = own
                counts += np.bincount(np.frombuffer(slots, np.uint16), minlength=1 << 16)
        if bucket is not None:
            yield total()

    dealt = docs.select("text").mapInArrow(deal, "bucket int, slots binary").repartition("bucket").sortWithinPartitions("bucket")
    maps: tuple[list, list] = ([b""] * BUCKETS, [b""] * BUCKETS)
    for row in dealt.mapInArrow(add_up, "bucket int, shared binary, common binary").toLocalIterator():
        for bits, name in zip(maps, ("shared", "common")):
            bits[row["bucket"]] = bytes(row[name])
    return maps


def unpacked(parts: list[bytes]) -> np.ndarray:
    """A whole bit map from its compressed buckets; an empty one has no bit set."""
    none = bytes(1 << 13)
    return np.frombuffer(b"".join(zlib.decompress(part) if part else none for part in parts), np.uint8)


def prefix_size(n: int, percent: int) -> int:
    """How many first shingles of a set of ``n`` must meet those of any set as similar as ``percent``."""
    return n - -(-percent * n // 100) + 1


def set_key(shingles: np.ndarray) -> int:
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def prefixes(docs: DataFrame, spread: Broadcast, words: int, percent: int) -> DataFrame:
    """Per row: n_shingles, set_key (equal for equal sets), prefix_key, and the prefix shingles that other documents may hold with their places."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, common = map(unpacked, spread.value)
        for batch in batches:
            for part in blocks(batch, "text"):
                rows = []
                for shingles in shingle_sets(part.column("text").to_pylist(), words):
                    late = bit(common, slots_of(shingles))
                    prefix = np.concatenate([shingles[~late], shingles[late]])[: prefix_size(len(shingles), percent)] if len(shingles) else shingles
                    places = np.flatnonzero(bit(shared, slots_of(prefix)))
                    rows.append((len(shingles), set_key(shingles) if len(shingles) else None, set_key(prefix), prefix[places].view(np.int64), places.astype(np.int32)))
                n, key, prefix_key, tokens, places = zip(*rows)
                names = ["doc_id", "row_hash", "n_shingles", "set_key", "prefix_key", "tokens", "places"]
                columns = [part.column("doc_id"), part.column("row_hash"), pa.array(n, pa.int64()), pa.array(key, pa.int64()), pa.array(prefix_key, pa.int64())]
                columns += [pa.array(tokens, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, row_hash long, n_shingles long, set_key long, prefix_key long, tokens array<long>, places array<int>"
    return docs.mapInArrow(first, schema)


def sets_in(docs: DataFrame, sets: DataFrame, pairs: DataFrame, words: int, column: str, kind: pa.DataType, form: Callable[[np.ndarray], object]) -> DataFrame:
    """Columns set_key and ``column`` (the shingles in some ``form``) of every set in ``pairs``; mostly the text of one document of each is read into a set again.

    A few other sets and repeats may be among the rows, which pairs never ask for or which pair alike.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                keys, found = zip(*((set_key(s), form(s)) for s in shingle_sets(part.column("text").to_pylist(), words)))
                yield pa.RecordBatch.from_pydict({"set_key": pa.array(keys, pa.int64()), column: pa.array(found, kind)})

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    ids = sets.join(wanted, "set_key", "left_semi").select("row_hash")
    spelled = {pa.binary(): "binary", pa.list_(pa.int32()): "array<int>"}[kind]
    return rows_near(docs.select("row_hash", "text"), ids, "row_hash").select("text").mapInArrow(read, f"set_key long, {column} {spelled}")


def whole_sets(docs: DataFrame, sets: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """Columns set_key and shingles of every set in ``pairs``.

    Half of each hash is enough here: two sets are only compared with each other, where a chance
    match of two different shingles is as good as impossible.
    """
    return sets_in(docs, sets, pairs, words, "shingles", pa.list_(pa.int32()), lambda s: (s >> np.uint64(32)).astype(np.uint32).view(np.int32))


def outline(shingles: np.ndarray) -> bytes:
    """A bit map with two to four bits for each shingle, of which the shingle's last bits say which it sets."""
    bits = np.zeros(max(64, 1 << (2 * len(shingles)).bit_length()), bool)
    bits[(shingles & np.uint64(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def most_common(n: int, a: bytes, m: int, b: bytes) -> int:
    """The most shingles that sets of ``n`` and ``m`` with these outlines can share.

    Each bit that only one outline has stands for at least one shingle that only this set has.
    """
    x, y = (np.frombuffer(bits, np.uint64) for bits in (a, b))
    while len(x) != len(y):  # the longer map is folded, as if it had been made shorter
        x, y = (v if len(v) <= len(w) else v[: len(v) // 2] | v[len(v) // 2 :] for v, w in ((x, y), (y, x)))
    return min(n - int(np.bitwise_count(x & ~y).sum()), m - int(np.bitwise_count(y & ~x).sum()))


def hopeful(outlined: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sizes and outlines leave it open whether they are similar enough."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, a, m, b = (batch.column(name).to_pylist() for name in ("a_size", "a_bits", "b_size", "b_bits"))
            kept = [(100 + percent) * most_common(*pair) >= percent * (pair[0] + pair[2]) for pair in zip(n, a, m, b)]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return outlined.mapInArrow(judge, "a long, b long")


def verified(spark: SparkSession, docs: DataFrame, sets: DataFrame, pairs: DataFrame, words: int, percent: int, step: str) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough; whole sets move only where their outlines leave it open."""
    outlines = stored(sets_in(docs, sets, pairs, words, "bits", pa.binary(), outline), spark, "set-outlines")
    outlined = pairs.select("a", "b")
    for side in "ab":
        sized = sets.select(F.col("set_key").alias(side), F.col("n_shingles").alias(f"{side}_size"))
        outlined = outlined.join(outlines.select(F.col("set_key").alias(side), F.col("bits").alias(f"{side}_bits")), side).join(sized, side)
    near = stored(hopeful(outlined, percent).distinct(), spark, "hopeful-pairs")
    whole = stored(whole_sets(docs, sets, near, words), spark, "candidate-sets")
    left, right = (whole.select(F.col("set_key").alias(side), F.col("shingles").alias(f"{side}_set")) for side in "ab")
    both = F.size(F.array_intersect("a_set", "b_set"))
    found = near.join(left, "a").join(right, "b").where(100 * both >= percent * (F.size("a_set") + F.size("b_set") - both)).select("a", "b")
    found = stored(found, spark, step)
    discard(outlines, near, whole)
    return found


def common_shingles(a: list[np.ndarray], b: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """The size of the intersection of each set in ``a`` with each in ``b``."""
    values, place, counts = np.unique(np.concatenate([*a, *b]), return_inverse=True, return_counts=True)
    column = np.cumsum(counts > 1) - 1  # what only one set holds has no part in an intersection
    row = np.repeat(np.arange(len(a) + len(b)), [len(x) for x in (*a, *b)])
    row, place = row[counts[place] > 1], column[place[counts[place] > 1]]
    order = np.argsort(place, kind="stable")
    row, place = row[order], place[order]
    both = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, width):
        part = slice(*np.searchsorted(place, [start, start + width]))
        holds = np.zeros((len(a) + len(b), width), np.float32)
        holds[row[part], place[part] - start] = 1
        both += holds[: len(a)] @ holds[len(a) :].T
    return both


def crowd_links(sets: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets within each crowd; ``sets`` has crowd and set_key."""

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        ids, block = rows["set_key"].to_numpy(), rows["block"].to_numpy()
        found = [np.asarray(x.values) for x in rows["shingles"]]
        sides = [np.flatnonzero(block == side.as_py()) for side in key[1:]]
        sizes = np.array([len(x) for x in found])
        x, y = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if all(map(len, sides)):
            both = common_shingles(*([found[i] for i in side] for side in sides))
            i, j = np.nonzero(100 * both >= percent * (sizes[sides[0]][:, None] + sizes[sides[1]] - both))
            x, y = sides[0][i], sides[1][j]
        roots = local_components(len(ids), x, y)
        moved = roots != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[roots[moved]]})

    blocks_of = sets.groupBy("crowd").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    dealt = sets.join(blocks_of, "crowd").withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("n_blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))).join(whole, "set_key")
    dealt = dealt.select("crowd", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "set_key", "shingles")
    return dealt.groupBy("crowd", "low", "high").applyInArrow(compare, "a long, b long")


def fitting(a: str, b: str, percent: int) -> Column:
    """Whether two groups that share a shingle at these places can still be similar enough, by size and place."""
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    i, j = F.col(f"{a}.place"), F.col(f"{b}.place")
    most = F.least(i, j) + F.least(n - i, m - j)
    return ((100 + percent) * most >= percent * (n + m)) & (100 * F.least(n, m) >= percent * F.greatest(n, m))


def group_documents(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest id reachable over links, or its own),
    component (a number that no other component has; null without words) and row_hash (of id and text).

    Documents link whose sets of ``words``-word shingles have at least ``percent`` hundredths in common.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(doc_id, text).alias("row_hash"))
    spread = spark.sparkContext.broadcast(shingle_spread(docs, words))
    rows = stored(prefixes(docs, spread, words, percent), spark, "document-prefixes")
    spread.destroy()
    one = F.min_by(F.struct("row_hash", "n_shingles", "prefix_key", "tokens", "places"), "row_hash").alias("one")
    sets = stored(rows.where("set_key is not null").groupBy("set_key").agg(one).select("set_key", "one.*"), spark, "shingle-sets")
    grouped = sets.groupBy("prefix_key", "n_shingles").agg(F.min("set_key").alias("head"))
    members = sets.select("set_key", "prefix_key", "n_shingles").join(grouped, ["prefix_key", "n_shingles"]).select("head", "set_key")
    heads = sets.join(grouped.select(F.col("head").alias("set_key")), "set_key", "left_semi")
    alone = stored(heads.select(F.col("set_key").alias("head"), "n_shingles", F.inline(F.arrays_zip(F.col("tokens").alias("token"), F.col("places").alias("place")))), spark, "prefix-entries")
    # The bit map lets pass more shingles of one group alone the more there are; these go before anything else moves.
    shared = alone.groupBy("token").agg(F.count("*").alias("n")).where("n > 1").select("token")
    entries = stored(alone.join(shared, "token", "left_semi"), spark, "shared-entries")
    discard(alone)

    # First round: each group with the group that leads most of its shingles, and each member with its head.
    leaders = entries.groupBy("token").agg(F.min(F.struct("head", "n_shingles", "place")).alias("b"), F.count("*").alias("n")).where("n > 1")
    led = entries.select("token", F.struct("head", "n_shingles", "place").alias("a")).join(leaders, "token").where(F.col("a.head") != F.col("b.head"))
    led = led.where(fitting("a", "b", percent)).groupBy(F.col("a.head").alias("a"), F.col("b.head").alias("b")).count()
    best = led.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    inner = members.where("head <> set_key").select(F.col("set_key").alias("a"), F.col("head").alias("b"))
    first_pairs = stored(best.union(inner), spark, "first-pairs")
    links = verified(spark, docs, sets, first_pairs, words, percent, "first-links")
    settled = connected_components(spark, links)

    # Second round: all pairs of groups that share a shingle across components, with all their members.
    placed = members.join(settled, F.col("set_key") == F.col("node"), "left").select("head", "set_key", F.coalesce("component", "set_key").alias("component"))
    placed = stored(placed, spark, "placed-sets")
    parts = placed.groupBy("head").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_entries = entries.join(parts, "head")
    mixed = open_entries.groupBy("token").agg(F.min("low").alias("x"), F.max("high").alias("y"), F.count("*").alias("n"), F.min("head").alias("first")).where("x <> y")
    met = stored(open_entries.join(mixed, "token").select("token", "n", "first", F.struct("head", "n_shingles", "place").alias("a")), spark, "open-entries")
    few = met.where(F.col("n") <= CROWD).select("token", "a")
    few = few.join(few.withColumnRenamed("a", "b"), "token").where((F.col("a.head") < F.col("b.head")) & fitting("a", "b", percent))
    few = few.select(F.col("a.head").alias("a_head"), F.col("b.head").alias("b_head")).distinct()
    left, right = (placed.select(F.col("head").alias(f"{side}_head"), F.col("set_key").alias(side), F.col("component").alias(f"{side}_part")) for side in "ab")
    pairs = few.join(left, "a_head").join(right, "b_head").where("a_part <> b_part").select("a", "b")
    second_pairs = stored(pairs, spark, "second-pairs")
    more = verified(spark, docs, sets, second_pairs, words, percent, "second-links")

    # Crowds: groups that meet at a crowded shingle, and groups whose own members are apart.
    crowded = met.where(F.col("n") > CROWD).select(F.col("a.head").alias("head"), "first")
    crowded = crowded.union(parts.where("low <> high").select("head", F.col("head").alias("first")))
    crowds = connected_components(spark, crowded).withColumnRenamed("node", "head").union(crowded.where("head = first").select("head", "first").distinct())
    crowds = crowds.groupBy("head").agg(F.min("component").alias("crowd"))
    in_crowds = stored(placed.join(crowds, "head").select("crowd", "set_key"), spark, "crowds")
    whole = whole_sets(docs, sets, in_crowds.select(F.col("set_key").alias("a"), F.col("set_key").alias("b")), words)
    more = more.union(stored(crowd_links(in_crowds, whole, percent), spark, "crowd-links"))
    discard(sets, entries, first_pairs, placed, met, second_pairs, in_crowds)
    components = connected_components(spark, links.union(more))

    reached = rows.join(components, F.col("set_key") == F.col("node"), "left").select("doc_id", "row_hash", "n_shingles", F.coalesce("component", "set_key").alias("component"))
    smallest = reached.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return reached.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"), "component", "row_hash")
