"""Small hand-worked cases with exact expected values."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import token_set
from tessera.operators import als as al
from tessera.operators import jaccard as jc
from tessera.operators import kmeans as km
from tessera.operators.kmedoids import kmedoids


@pytest.fixture(scope="module")
def six_points(spark):
    rows = [(1, 0.0, 0.0), (2, 0.0, 2.0), (3, 2.0, 0.0), (4, 2.0, 2.0), (5, 10.0, 0.0), (6, 12.0, 0.0)]
    return spark.createDataFrame(rows, "point_id long, x double, y double")


START = [(1, 0.0, 0.0), (2, 2.0, 0.0)]


def clusters_of(run):
    groups = {}
    for r in run.assignment().collect():
        groups.setdefault(r.cluster, set()).add(r.point_id)
    return groups


def sse_of(run):
    return km.fit_summary(run).first().sse


def test_kmeans_converges(six_points):
    run = km.kmeans(six_points, 2, start=START)
    assert clusters_of(run) == {1: {1, 2, 3, 4}, 2: {5, 6}}
    assert run.centres == [(1, 1.0, 1.0), (2, 11.0, 0.0)]
    assert (run.rounds, run.converged) == (3, True)
    assert sse_of(run) == pytest.approx(10.0)


def test_kmeans_one_round(six_points):
    run = km.kmeans(six_points, 2, start=START, max_iter=1)
    assert clusters_of(run) == {1: {1, 2}, 2: {3, 4, 5, 6}}
    assert run.centres == [(1, 0.0, 1.0), (2, 6.5, 0.5)]
    assert (run.rounds, run.converged) == (1, False)
    assert sse_of(run) == pytest.approx(88.0)


def test_kmeans_tie_goes_to_lowest_cluster(spark):
    pts = spark.createDataFrame([(7, 1.0, 0.0)], "point_id long, x double, y double")
    row = km.nearest(pts, START).first()
    assert (row.cluster, row.distance) == (1, 1.0)


def test_kmeans_empty_cluster_is_dropped(six_points):
    run = km.kmeans(six_points, 2, start=[(1, 0.0, 0.0), (2, 0.0, 0.0)], max_iter=1)
    assert [c for c, _, _ in run.centres] == [1]


TEXTS = ["a b c", "a b d e", "a b c d", "a b c d f", "x y", "x z w", "x y z", "q"]


@pytest.fixture(scope="module")
def text_sets(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS, start=1)), "tweet_id long, text string")
    return jc.token_sets(df).cache()


def seeds_of(sets):
    rows = {r.tweet_id: list(r.tokens) for r in sets.collect()}
    return [(1, 1, rows[1]), (2, 5, rows[5])]


def final_sse(res):
    return res.assignment().agg(F.sum(F.col("distance") ** 2)).first()[0]


@pytest.mark.parametrize(
    "rule,accept,medoids,trials,cost,best,sse",
    [
        ("closest_pair", "improving", [4, 7], ["191/60", "44/15"], "44/15", "44/15", "163/90"),
        ("second_member", "improving", [1, 5], ["43/12", "7/2"], "10/3", "10/3", "4061/1800"),
        ("second_member", "always", [2, 6], ["43/12", "15/4"], "15/4", "10/3", "1033/400"),
    ],
)
def test_kmedoids_sweep(text_sets, rule, accept, medoids, trials, cost, best, sse):
    res = kmedoids(text_sets, seeds_of(text_sets), rule, accept)
    members = {}
    for r in res.assignment().collect():
        members.setdefault(r.cluster, set()).add(r.tweet_id)
    assert members == {1: {1, 2, 3, 4, 8}, 2: {5, 6, 7}}
    assert [m[1] for m in res.medoids] == medoids
    assert res.seed_cost == pytest.approx(float(Fraction(10, 3)))
    assert res.trial_costs == pytest.approx([float(Fraction(t)) for t in trials])
    assert res.cost == pytest.approx(float(Fraction(cost)))
    assert res.best_cost == pytest.approx(float(Fraction(best)))
    assert final_sse(res) == pytest.approx(float(Fraction(sse)))


def test_jaccard_unit_case(spark):
    df = spark.createDataFrame([("the long march", "ides of march")], "a string, b string")
    d = df.select(jc.jaccard_distance(token_set(F.col("a")), token_set(F.col("b")))).first()[0]
    assert d == pytest.approx(0.8)


@pytest.mark.parametrize(
    "text,tokens",
    [
        ("a  b", ["", "a", "b"]),
        (" a", ["", "a"]),
        ("a  ", ["a"]),
        ("", [""]),
        ("  ", []),
        ("A a a,", ["A", "a", "a,"]),
        ("a\x0bb", ["a", "b"]),
        ("a\xa0b", ["a\xa0b"]),
        ("b\r\na\tb\f", ["", "a", "b"]),
    ],
)
def test_token_sets(spark, text, tokens):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(token_set(F.col("text"))).first()[0] == tokens


def test_empty_sets_are_zero_apart(spark):
    df = spark.createDataFrame([("  ", "\t"), ("  ", "a")], "a string, b string")
    got = [r[0] for r in df.select(jc.jaccard_distance(token_set(F.col("a")), token_set(F.col("b")))).collect()]
    assert got == [0.0, 1.0]


VECTORS = {1: [5, 3, 0, 1], 2: [4, 0, 0, 1], 3: [0, 2, 5, 4], 4: [5, 3, 0, 1], 5: [0, 0, 4, 0], 6: [2, 2, 2, 2]}


@pytest.fixture(scope="module")
def sparse_ratings(spark):
    rows = [
        (u, m, float(v)) for m, vec in VECTORS.items() for u, v in enumerate(vec, start=1) if v != 0
    ]
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double")


F4 = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 30, 1.0), (3, 20, 2.0)]


@pytest.mark.parametrize("step", [al.half_step, al.equal_component_step])
def test_als_one_round_from_constant_start(spark, tmp_path, step):
    cur = spark.createDataFrame(F4, "user_id long, movie_id long, rating double")
    run = al.als(cur, str(tmp_path / "als"), rank=5, reg=1.0, rounds=1, init="constant", step=step)
    users = {r.id: r.factors for r in run.user_factors.collect()}
    items = {r.id: r.factors for r in run.item_factors.collect()}
    for key, frac in {1: Fraction(8, 7), 2: Fraction(5, 7), 3: Fraction(4, 9)}.items():
        assert users[key] == pytest.approx([float(frac)] * 5, rel=1e-12)
    expected_items = {10: Fraction(210, 247), 20: Fraction(17136, 33809), 30: Fraction(35, 174)}
    for key, frac in expected_items.items():
        assert items[key] == pytest.approx([float(frac)] * 5, rel=1e-12)
    pairs = spark.createDataFrame([(1, 10), (3, 30), (9, 10)], "user_id long, movie_id long")
    pred = {(r.user_id, r.movie_id): r.prediction for r in al.predict(pairs, run.user_factors, run.item_factors).collect()}
    assert pred[(1, 10)] == pytest.approx(4.858300, abs=1e-6)
    assert pred[(3, 30)] == pytest.approx(0.446999, abs=1e-6)
    assert pred[(9, 10)] is None


def test_kmeans_many_equals_separate_runs(spark):
    import random

    rnd = random.Random(9)
    rows = [(i, round(rnd.uniform(0, 1), 2), round(rnd.uniform(0, 1), 2)) for i in range(200)]
    df = spark.createDataFrame(rows, "point_id long, x double, y double")
    together = km.fit_summaries(km.kmeans_many(df, [2, 3, 4]))
    got = {r.k: (r.rounds, r.converged, r.clusters, round(r.sse, 9)) for r in together.collect()}
    for k in (2, 3, 4):
        alone = km.fit_summary(km.kmeans(df, k)).first()
        assert got[k] == (alone.rounds, alone.converged, alone.clusters, round(alone.sse, 9))


def test_resolve_seed_ids(spark, text_sets):
    seeds = spark.createDataFrame([(1, 5), (2, 1)], "cluster int, tweet_id long")
    got = sorted((r.cluster, r.tweet_id, list(r.tokens)) for r in jc.resolve_seed_ids(text_sets, seeds).collect())
    assert got == [(1, 5, ["x", "y"]), (2, 1, ["a", "b", "c"])]
    unknown = spark.createDataFrame([(1, 5), (2, 99)], "cluster int, tweet_id long")
    with pytest.raises(Exception):
        jc.resolve_seed_ids(text_sets, unknown).collect()
