"""How the vocabulary of each source differs from that of the others in its language.

Terms are runs of letters; everything else in ASCII parts them.  Texts are first cut at white
space only, which no term crosses.  Tasks count these chunks document by document and deal them
out by chunk; where all counts of a chunk meet, it is searched for terms once, and its counts
pass on to them.

A term counts for a language from a number of documents on.  Up to that number each document
keeps a count of its own, so that one which holds the term in several chunks counts once.
Beyond it the documents of a source become one sum, so no term takes more room than so many
documents or all sources do.

Defined results: null text, language or source reads as an empty one; rows that repeat a
document are documents of their own; a language in which no term is frequent enough has
pairs of value 0 and no terms; an empty table gives no rows; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import stored

#: What parts terms within a chunk.
BETWEEN_TERMS = r"[^A-Za-z\x{80}-\x{10FFFF}]+"

#: Bytes of text that a task counts at once, and rows that it merges at once.
TEXT_BYTES, ROWS = 24 << 20, 200_000
#: Terms and sources whose shares are compared at once.
TERMS, SOURCES = 4096, 256

#: The occurrences of an item in one document, or in all of a source if the document is MANY.
COUNT = np.dtype([("source", "<i8"), ("doc", "<i8"), ("n", "<i8")])
MANY = -1
ITEMS = "lang string, item string, counts binary"


def added_up(item: np.ndarray, counts: np.ndarray, documents: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts sorted by item, one per document of an item, or per source once ``documents`` have it."""

    def total(item: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((counts["source"], counts["doc"], item))
        item, counts = item[order], counts[order]
        new = np.ones(len(item), bool)
        new[1:] = (item[1:] != item[:-1]) | (counts["doc"][1:] != counts["doc"][:-1]) | (counts["source"][1:] != counts["source"][:-1])
        first = np.flatnonzero(new)
        sums = counts[first]
        sums["n"] = np.add.reduceat(counts["n"], first)
        return item[first], sums

    if not len(item):
        return item, counts
    item, counts = total(item, counts)
    many = (np.bincount(item) >= documents) | (np.bincount(item, counts["doc"] == MANY) > 0)
    counts["doc"][many[item]] = MANY
    return total(item, counts)


def packed(lang: pa.Array, item: pa.Array, place: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """A row with all counts for each language and item; ``place`` says where in the two arrays those of a count are."""
    first = np.flatnonzero(np.diff(place, prepend=-1))
    ends = np.append(first, len(place)).astype(np.int32) * COUNT.itemsize
    held = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(counts.tobytes())])
    return pa.RecordBatch.from_arrays([lang.take(pa.array(place[first])), item.take(pa.array(place[first])), held], names=["lang", "item", "counts"])


def merged(table: pa.Table, documents: int, split: bool = False) -> pa.RecordBatch:
    """The rows of ``table`` with the counts of equal items added up; with ``split``, each item is replaced by its terms first."""
    lang, item, held = (table[name].combine_chunks() for name in ("lang", "item", "counts"))
    sizes = pc.binary_length(held).to_numpy(zero_copy_only=False) // COUNT.itemsize
    counts = np.frombuffer(b"".join(held.to_pylist()), COUNT)
    item = item.dictionary_encode()
    names, codes = item.dictionary, item.indices.to_numpy()
    rows = np.arange(len(codes))
    if split:
        terms = pc.ascii_split_whitespace(pc.replace_substring_regex(names, BETWEEN_TERMS, " ")).take(item.indices)
        rows, terms = pc.list_parent_indices(terms).to_numpy(), pc.list_flatten(terms)
        real = pc.not_equal(terms, "").to_numpy(zero_copy_only=False)
        terms = terms.filter(pa.array(real)).dictionary_encode()
        names, codes, rows = terms.dictionary, terms.indices.to_numpy(), rows[real]
    langs = lang.dictionary_encode()
    key, place = np.unique(codes.astype(np.int64) * len(langs.dictionary) + langs.indices.to_numpy()[rows], return_inverse=True)
    # The counts of row r are those from starts[r] on; each is taken for every term of the row.
    starts, taken = np.cumsum(sizes) - sizes, sizes[rows]
    within = np.arange(taken.sum()) - np.repeat(np.cumsum(taken) - taken, taken)
    place, counts = added_up(np.repeat(place, taken), counts[np.repeat(starts[rows], taken) + within], documents)
    n_langs = max(1, len(langs.dictionary))
    return packed(langs.dictionary.take(pa.array(key % n_langs)), names.take(pa.array(key // n_langs)), place, counts)


def complete_items(batches: Iterator[pa.RecordBatch], documents: int) -> Iterator[pa.Table]:
    """Tables that together hold a sorted stream, with all rows of an item in one of them."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= ROWS:
            table = pa.Table.from_batches(held)
            cut = pc.index(table["item"], table["item"][-1]).as_py()
            if cut:
                yield table.slice(0, cut)
            held = [merged(table.slice(cut), documents)]
            n = held[0].num_rows
    if held:
        yield pa.Table.from_batches(held)


def chunk_counts(docs: DataFrame, documents: int) -> DataFrame:
    """The counts of the chunks between white space, added up within tasks."""

    def count(batch: pa.Table) -> pa.RecordBatch:
        text, lang, source, doc = (batch[name].combine_chunks() for name in ("text", "lang", "source", "doc"))
        chunks = pc.ascii_split_whitespace(pc.ascii_lower(text))
        parent, chunks = pc.list_parent_indices(chunks).to_numpy(), pc.list_flatten(chunks).dictionary_encode()
        names, langs = chunks.dictionary, lang.dictionary_encode()
        key, n = np.unique(parent * len(names) + chunks.indices.to_numpy(), return_counts=True)
        row, code = np.divmod(key, max(1, len(names)))
        real = pc.not_equal(names, "").to_numpy(zero_copy_only=False)[code]
        row, code, n = row[real], code[real], n[real]
        counts = np.empty(len(row), COUNT)
        counts["source"], counts["doc"], counts["n"] = source.to_numpy()[row], doc.to_numpy()[row], n
        n_langs = len(langs.dictionary)
        key, place = np.unique(code * n_langs + langs.indices.to_numpy()[row], return_inverse=True)
        place, counts = added_up(place, counts, documents)
        return packed(langs.dictionary.take(pa.array(key % n_langs)), names.take(pa.array(key // n_langs)), place, counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            # A batch may hold many long texts; its parts are counted when there is enough of them.
            for start in range(0, batch.num_rows, 500):
                held.append(batch.slice(start, 500))
                size += pc.sum(pc.binary_length(held[-1].column("text"))).as_py()
                if size >= TEXT_BYTES:
                    yield count(pa.Table.from_batches(held))
                    held, size = [], 0
        if held:
            yield count(pa.Table.from_batches(held))

    return docs.select("text", "lang", F.xxhash64("source").alias("source"), F.monotonically_increasing_id().alias("doc")).mapInArrow(run, ITEMS)


def term_counts(docs: DataFrame, documents: int = 10) -> DataFrame:
    """lang, source (its hash), term, n and total (the term's occurrences in the source and the language) of terms in ``documents`` or more of a language's."""

    def to_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_items(batches, documents):
            yield merged(pa.Table.from_batches([merged(table, documents)]), documents, split=True)

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_items(batches, documents):
            found = merged(table, documents)
            sizes = pc.binary_length(found["counts"]).to_numpy(zero_copy_only=False) // COUNT.itemsize
            counts, row = np.frombuffer(b"".join(found["counts"].to_pylist()), COUNT), np.repeat(np.arange(len(sizes)), sizes)
            total = np.zeros(len(sizes), np.int64)
            np.add.at(total, row, counts["n"])
            kept = counts["doc"] == MANY
            counts, row = counts[kept], row[kept]
            columns = [found["lang"].take(pa.array(row)), pa.array(counts["source"]), found["item"].take(pa.array(row)), pa.array(counts["n"]), pa.array(total[row])]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "total"])

    terms = chunk_counts(docs, documents).repartition("item").sortWithinPartitions("item").mapInArrow(to_terms, ITEMS)
    return terms.repartition("item").sortWithinPartitions("item").mapInArrow(frequent, "lang string, source long, term string, n long, total long")


def share(count: str, of: str) -> Column:
    """A term's smoothed share of ``of`` occurrences among ``n_terms`` terms, in whole billionths, exact for any counts."""
    whole = f"(1000000000 * CAST({count} + 2 AS DECIMAL(19, 0))) DIV CAST({of} + 2 * n_terms AS DECIMAL(19, 0))"
    return F.when(F.col("n_terms") > 0, 1 + F.expr(whole)).otherwise(F.lit(1)).cast("long")


def distance(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) DIV ({p} + {q})")


def pair_sums(key: tuple, rows: pa.Table) -> pa.Table:
    """Sums of distances over the terms of a slot that any of the sources has, for each pair of sources of two blocks."""
    lang, _, low, high = (value.as_py() for value in key)
    source, term, p, block = (rows[name].to_pylist() for name in ("source", "term", "p", "block"))
    bases = sorted((b, s, v) for b, s, t, v in zip(block, source, term, p) if t is None)
    columns = {t: k for k, t in enumerate(dict.fromkeys(t for t in term if t is not None))}
    places = {s: k for k, (_, s, _) in enumerate(bases)}
    shares = np.repeat(np.array([v for *_, v in bases], np.int64)[:, None], len(columns), axis=1)
    for s, t, v in zip(source, term, p):
        if t is not None:
            shares[places[s], columns[t]] = v
    found = []
    for i, (b, s, _) in enumerate(bases):
        others = [j for j in range(i + 1, len(bases)) if b == low and bases[j][0] == high]
        if others:
            gaps = shares[others] - shares[i]
            sums = (gaps * gaps // (shares[others] + shares[i])).sum(axis=1)
            found += [(lang, s, bases[j][1], int(v), len(columns)) for j, v in zip(others, sums)]
    names, kinds = ["lang", "a", "b", "value", "seen"], [pa.string()] * 3 + [pa.int64()] * 2
    return pa.table([pa.array([row[k] for row in found], kind) for k, kind in enumerate(kinds)], names=names)


def source_divergence(spark: SparkSession, docs: DataFrame, documents: int = 10, top: int = 10) -> DataFrame:
    """lang, source, part, item, value, rank.

    Part ``pair`` ranks the other sources of the language by the distance of their vocabularies from the
    source's; part ``term`` has the ``top`` terms that are more frequent in the source than in its language.
    """
    docs = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("text", "lang", "source")])
    named = stored(docs.select("lang", "source", F.xxhash64("source").alias("key")).distinct(), spark, "sources")
    counts = term_counts(docs, documents).withColumnRenamed("source", "key").join(named, ["lang", "key"]).drop("key")
    counts = stored(counts, spark, "frequent-terms")
    terms = counts.select("lang", "term", "total").distinct()
    languages = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("total").alias("lang_size"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = named.drop("key").join(sizes, ["lang", "source"], "left").join(languages, "lang", "left").fillna(0, ["size", "n_terms", "lang_size"])
    groups = stored(groups.withColumn("zero", F.lit(0)).withColumn("base", share("zero", "size")).drop("zero"), spark, "source-sizes")
    shares = counts.join(groups, ["lang", "source"]).withColumns({"p": share("n", "size"), "q": share("total", "lang_size")})

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance("p", "q").alias("value"))
    typical = typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    # Each block of sources meets each other one of its language, slot of terms by slot.
    dealt = groups.groupBy("lang").agg(F.ceil(F.count("*") / SOURCES).cast("int").alias("n_blocks"), F.greatest(F.lit(1), F.ceil(F.max("n_terms") / TERMS)).cast("int").alias("n_slots"))
    slot = F.pmod(F.xxhash64("term"), F.col("n_slots")).cast("int")
    present = shares.select("lang", "source", "term", "p").join(dealt, "lang").withColumn("slot", slot)
    bases = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), F.col("base").alias("p")).join(dealt, "lang")
    rows = present.unionByName(bases.withColumn("slot", F.explode(F.sequence(F.lit(0), F.col("n_slots") - 1))))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("source"), F.col("n_blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    rows = rows.select("lang", "slot", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "source", "term", "p")
    sums = rows.groupBy("lang", "slot", "low", "high").applyInArrow(pair_sums, "lang string, a string, b string, value long, seen long")
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))
    left, right = (groups.select("lang", F.col("source").alias(side), "n_terms", F.col("base").alias(f"{side}_base")) for side in "ab")
    sums = sums.join(left, ["lang", "a"]).join(right.drop("n_terms"), ["lang", "b"])
    sums = sums.withColumn("value", F.col("value") + (F.col("n_terms") - F.col("seen")) * distance("a_base", "b_base"))  # terms that neither has
    both = F.inline(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = sums.select("lang", "value", both).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(typical)
