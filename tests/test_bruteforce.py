"""Distributed operators against brute-force versions on small generated inputs."""

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import jaccard as jc
from tessera.operators import kmeans as km
from tessera.operators import vector_kmeans as vk
from tessera.operators.ranking import global_row_number


def make_ratings(seed=7, users=30, movies=25, density=0.25):
    rnd = random.Random(seed)
    rows = []
    for m in range(1, movies + 1):
        for u in range(1, users + 1):
            if rnd.random() < density:
                rows.append((u, m, float(rnd.choice([1, 2, 3, 3.5, 4, 5]))))
    # Odd rows: a movie every user rated alike (constant vector) and a movie with one rating.
    rows += [(u, 100, 4.0) for u in range(1, users + 1)]
    rows += [(3, 101, 5.0)]
    return rows


def dense(rows):
    users = sorted({u for u, _, _ in rows})
    movies = sorted({m for _, m, _ in rows})
    mat = np.zeros((len(movies), len(users)))
    for u, m, r in rows:
        mat[movies.index(m), users.index(u)] = r
    return movies, mat


@pytest.fixture(scope="module")
def ratings_rows():
    return make_ratings()


@pytest.fixture(scope="module")
def ratings_df(spark, ratings_rows):
    return spark.createDataFrame(ratings_rows, "user_id long, movie_id long, rating double").cache()


def np_pearson(a, b):
    n = len(a)
    vx = n * (a * a).sum() - a.sum() ** 2
    vy = n * (b * b).sum() - b.sum() ** 2
    if vx <= 0 or vy <= 0:
        return None
    return (n * (a * b).sum() - a.sum() * b.sum()) / (np.sqrt(vx) * np.sqrt(vy))


def test_vector_kmeans_matches_dense(ratings_df, ratings_rows):
    run = vk.vector_kmeans(ratings_df, k=4, rounds=5)
    movies, mat = dense(ratings_rows)
    order = sorted(
        movies,
        key=lambda m: (int(hashlib.md5(f"31:{m}".encode()).hexdigest()[:8], 16), m),
    )[:4]
    centres = {c + 1: mat[movies.index(m)] for c, m in enumerate(order)}

    def assign():
        out = {}
        for i, m in enumerate(movies):
            best = min((np.linalg.norm(mat[i] - v), c) for c, v in centres.items())
            out[m] = best
        return out

    for _ in range(5):
        a = assign()
        centres = {
            c: np.mean([mat[movies.index(m)] for m in movies if a[m][1] == c], axis=0)
            for c in sorted({c for _, c in a.values()})
        }
    want = assign()
    got = {r.movie_id: (r.distance, r.cluster) for r in run.assignment.collect()}
    assert set(got) == set(want)
    for m in movies:
        assert got[m][1] == want[m][1]
        assert got[m][0] == pytest.approx(want[m][0], abs=1e-9)


def random_sets(seed=3, n=60):
    rnd = random.Random(seed)
    vocab = [f"w{i}" for i in range(25)]
    base = [sorted(set(rnd.sample(vocab, rnd.randint(2, 8)))) for _ in range(n)]
    rows = []
    for i, toks in enumerate(base, start=1):
        if rnd.random() < 0.3 and i > 1:
            # Near copy of an earlier set: drop or add one token.
            src = list(base[rnd.randrange(i - 1)])
            toks = sorted(set(src[:-1] + [rnd.choice(vocab)]))
        rows.append((i, toks))
    rows.append((n + 1, list(rows[0][1])))  # exact copy
    rows.append((n + 2, []))  # empty set
    rows.append((n + 3, []))  # a second empty set
    return rows


def jac(a, b):
    a, b = set(a), set(b)
    u = len(a | b)
    return 0.0 if u == 0 else 1.0 - len(a & b) / u


def loosely_related_sets(n=400):
    """Made-up sets that share common tokens, with one near copy at the end."""
    rnd = random.Random(8)
    rows = [(i, sorted({f"common{rnd.randrange(12)}" for _ in range(9)} | {f"topic{rnd.randrange(60)}" for _ in range(6)})) for i in range(n)]
    return rows + [(n, sorted(rows[0][1][1:]))]


def test_point_assignment_matches_numpy(spark):
    rnd = np.random.default_rng(1)
    # Coordinates on a coarse grid so exact distance ties occur.
    pts = np.round(rnd.uniform(0, 1, size=(300, 2)) * 8) / 8
    centres = [(1, 0.25, 0.25), (2, 0.75, 0.75), (3, 0.25, 0.75), (4, 0.75, 0.25)]
    df = spark.createDataFrame(
        [(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "point_id long, x double, y double"
    )
    got = {r.point_id: r.cluster for r in km.nearest(df, centres).collect()}
    for i, (x, y) in enumerate(pts):
        d = [np.sqrt((x - cx) ** 2 + (y - cy) ** 2) for _, cx, cy in centres]
        assert got[i] == 1 + int(np.argmin(d))


def test_global_row_number(spark):
    rnd = random.Random(4)
    rows = [(i, rnd.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(7)
    got = {r.id: r.rn for r in global_row_number(df, [F.col("v"), F.col("id")]).collect()}
    want = {i: k + 1 for k, (v, i) in enumerate(sorted((v, i) for i, v in rows))}
    assert got == want


def test_medoid_distances_symmetric_and_bounded(spark):
    rows = random_sets(seed=2, n=20)
    df = spark.createDataFrame(rows, "tweet_id long, tokens array<string>")
    meds = [(c, i, t) for c, (i, t) in enumerate(rows[:5], start=1)]
    for r in jc.medoid_distances(df, meds).collect():
        t = dict(rows)[r.tweet_id]
        m = meds[r.cluster - 1][2]
        assert 0.0 <= r.distance <= 1.0
        assert r.distance == pytest.approx(jac(t, m))


@pytest.mark.parametrize("accept", ["improving", "always"])
def test_sweep_lookahead_keeps_decisions(spark, accept):
    rows = random_sets(seed=21, n=80)
    df = spark.createDataFrame(rows, "tweet_id long, tokens array<string>").cache()
    seeds = [(c, i, t) for c, (i, t) in enumerate(rows[:9], start=1)]
    cands = {c: rows[10 + c] for c in range(1, 10)}
    one = jc.sweep(df, seeds, cands, accept=accept, lookahead=1)
    four = jc.sweep(df, seeds, cands, accept=accept, lookahead=4)
    assert one.use_candidate == four.use_candidate
    assert one.trial_costs == pytest.approx(four.trial_costs)
    assert (one.seed_cost, one.cost, one.swaps_kept) == pytest.approx((four.seed_cost, four.cost, four.swaps_kept))
