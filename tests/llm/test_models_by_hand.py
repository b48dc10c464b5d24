"""Language profiles and the toxicity network against plain loops, and every query over empty tables."""

from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import queries
from tessera.llm.language_profiles import identify_language, learn_profiles
from tessera.llm.toxicity import HIDDEN, INPUTS, initial_weights, learn_toxicity, run, score_toxicity


def grams(text):
    """Runs of up to three letters, where all that lies between two words counts as one blank."""
    letters = "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
    letters = "".join(" " if blank else "".join(run) for blank, run in groupby(letters, str.isspace))
    return [g for size in (1, 2, 3) for i in range(len(letters) - size + 1) if (g := letters[i : i + size]) != " "]


def profile(texts, size):
    counts = Counter(g for text in texts for g in grams(text))
    return sorted(counts, key=lambda g: (-counts[g], len(g), g))[:size]


def test_language_distance_equals_the_plain_one(spark):
    """Made-up texts of three letter habits, short and long, with profiles that hold only part of the n-grams."""
    pick = np.random.default_rng(6)
    habits = {"aa": "abcde  ", "bb": "cdefgh  ", "cc": "aeghij. "}
    rows = [(i, lang, "".join(pick.choice(list(habits[lang]), pick.integers(3, 60)))) for i, lang in enumerate(sorted(habits) * 25)]
    size = 40
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    learned = learn_profiles(docs.where("doc_id < 45"), "text", "lang", F.col("doc_id"), size=size)
    profiles = {lang: profile([t for i, own, t in rows if own == lang and i < 45], size) for lang in habits}
    found = {row["doc_id"]: row for row in identify_language(docs, learned, size=size).collect()}
    for i, _, text in rows:
        own = profile([text], size)
        moved = {lang: sum(abs(p.index(g) - k) if g in p else size for k, g in enumerate(own)) for lang, p in profiles.items()}
        if own:
            assert found[i]["lang_pred"] == min(sorted(moved), key=moved.get)
            assert found[i]["score"] == pytest.approx(1 - min(moved.values()) / (size * len(own)))
        else:
            assert found[i]["lang_pred"] == "und"


def plain_logit(weights, words):
    """One window read step by step in both directions, then pooled by attention."""

    def squash(v):
        return 1 / (1 + np.exp(-v))

    def read(way, steps):
        w, u, b = (weights[f"{name}{way}"].astype(float) for name in "wub")
        h, states = np.zeros(HIDDEN), []
        for x in steps:
            a, own = x @ w + b, h @ u
            reset, stay = squash(a[:HIDDEN] + own[:HIDDEN]), squash(a[HIDDEN : 2 * HIDDEN] + own[HIDDEN : 2 * HIDDEN])
            h = (1 - stay) * np.tanh(a[2 * HIDDEN :] + reset * own[2 * HIDDEN :]) + stay * h
            states.append(h)
        return states

    states = [np.concatenate(pair) for pair in zip(read(0, words), read(1, words[::-1])[::-1])]
    focus = np.exp([s @ weights["attend"] for s in states])
    return sum(f * s for f, s in zip(focus / focus.sum(), states)) @ weights["out"] + weights["bias"]


def test_network_equals_a_plain_loop():
    """Windows of different lengths share a batch, and padding must not show."""
    pick = np.random.default_rng(1)
    weights = initial_weights(pick)
    sizes = np.array([7, 1, 4])
    there = np.arange(7)[:, None] < sizes
    x = (pick.normal(size=(7, 3, INPUTS)) * there[..., None]).astype(np.float32)
    wanted = [plain_logit(weights, x[:n, k].astype(float)) for k, n in enumerate(sizes)]
    assert run(weights, x, there)[0] == pytest.approx(wanted, abs=1e-4)


def test_toxicity_learns_only_from_the_given_rows(spark):
    """Made-up texts; the labels of every fourth document are wrong and must not be learned."""
    rude = [i % 2 for i in range(120)]
    rows = [(i, f"you {'gronk vile' if bad else 'kind friend'} number{i % 7} said hello") for i, bad in enumerate(rude)]
    docs = spark.createDataFrame([*rows, (500, None), (501, "")], "doc_id long, text string")
    held = F.col("doc_id") % 8 > 5
    labels = spark.createDataFrame([(i, 1 - bad if i % 8 > 5 else bad) for i, bad in enumerate(rude)] + [(500, None)], "doc_id long, toxic int")
    found = {row["doc_id"]: row for row in score_toxicity(docs, learn_toxicity(docs, labels, ~held)).collect()}
    assert [found[i]["predicted"] for i in range(120)] == rude
    assert found[500]["score"] == found[501]["score"] == 0


@pytest.fixture(scope="module")
def empty_tables(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "embeddings", "pages"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "query",
    [
        queries.document_rules,
        queries.document_toxicity,
        queries.vector_duplicates,
        queries.document_duplicates,
        queries.document_language,
        queries.document_perplexity,
        queries.packed_sequences,
    ],
)
def test_empty_tables_give_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).count() == 0
