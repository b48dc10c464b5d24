import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import source_divergence as module
from tessera.llm import queries
from tessera.llm.source_divergence import source_divergence

FIELDS = "text string, lang string, source string, term string, value double"


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def expected(docs, documents=10, top=10):
    """The same rows by plain counting, with Python's exact integers."""
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text or ""))
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    found = []
    for lang, in_docs in holders.items():
        kept = [t for t, n in in_docs.items() if n >= documents]
        sources = {s: c for (other, s), c in counts.items() if other == lang}

        def shares(count):
            size = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (size + 2 * len(kept)) for t in kept}

        f = lambda p, q: (p - q) ** 2 // (p + q)
        whole, own = shares(sum(sources.values(), Counter())), {s: shares(c) for s, c in sources.items()}
        for s, p in own.items():
            pairs = [(-sum(f(p[t], q[t]) for t in kept), other.encode(), other) for other, q in own.items() if other != s]
            terms = [(-f(p[t], whole[t]), t.encode(), t) for t in kept if sources[s][t] and p[t] > whole[t]]
            for part, items in ("pair", sorted(pairs)), ("term", sorted(terms)[:top]):
                found += [(lang, s, part, item, -value, rank + 1) for rank, (value, _, item) in enumerate(items)]
    return sorted(found)


def rows_of(frame):
    return sorted(tuple(row) for row in frame.select("lang", "source", "part", "item", "value", "rank").collect())


@pytest.fixture(scope="module")
def docs():
    """Made-up texts: terms that several chunks of a document hold, nulls, repeats, a long text and rare terms at the limit."""
    words = "the of İstanbul naïve Zug zug. (zug) don't a1b2 ÀÉ x-ray beam — 漢字 foo_bar".split(" ")
    rows = [(" ".join(words[(i * k) % len(words)] for k in range(1, i % 17 + 2)), "xy"[i % 2], f"src{i % 7}") for i in range(200)]
    rows += [(f"edge{chr(97 + i)} Edge{chr(97 + i)}! once", "x", f"src{n % 3}") for i in range(6) for n in range(i + 2)]
    rows += [(None, "x", "silent"), ("", None, None), ("the the", "", None), rows[3], rows[3], (" \t\n", "z", "a"), ("word", "z", "b"), ("the " * 50_000, "y", "src1")]
    return rows


@pytest.mark.parametrize("documents, sources, terms, text_bytes", [(10, 256, 4096, 1 << 24), (5, 2, 3, 20), (1, 3, 4096, 1)])
def test_divergence_matches_plain_counting(spark, docs, monkeypatch, documents, sources, terms, text_bytes):
    monkeypatch.setattr(module, "SOURCES", sources)
    monkeypatch.setattr(module, "TERMS", terms)
    monkeypatch.setattr(module, "TEXT_BYTES", text_bytes)
    frame = spark.createDataFrame([(*row, "own", 0.5) for row in docs], FIELDS).repartition(3)
    assert rows_of(source_divergence(spark, frame, documents)) == expected(docs, documents)


@pytest.mark.parametrize("rows", [1, 4, 1000])
def test_sorted_streams_are_cut_between_items(monkeypatch, rows):
    monkeypatch.setattr(module, "ROWS", rows)
    items, expected = sorted("a a a b c c d d d d d d d e".split()), Counter()
    batches = []
    for doc, item in enumerate(items):
        counts = np.array([(7, doc // 2, 1)], module.COUNT)
        batches.append(module.packed(pa.array(["x"]), pa.array([item]), np.zeros(1, np.int64), counts))
        expected[item] += 1
    found = Counter()
    for table in module.complete_items(iter(batches), 3):
        part = module.merged(table, 3)
        for item, counts in zip(part["item"].to_pylist(), part["counts"].to_pylist()):
            assert item not in found
            counts = np.frombuffer(counts, module.COUNT)
            found[item] = counts["n"].sum()
            assert (counts["doc"] == module.MANY).all() == (item == "d")
    assert found == expected


def test_no_documents(spark):
    assert source_divergence(spark, spark.createDataFrame([], FIELDS)).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_vocabularies_of_the_document_table(spark, data_root, size):
    docs = queries.table(spark, f"{data_root}/{size}", "documents").select("text", "lang", "source").collect()
    assert rows_of(queries.source_vocabularies(spark, f"{data_root}/{size}")) == expected([tuple(row) for row in docs])
