"""Customer segments and their silhouettes against plain numpy."""

import datetime as dt
import math

import numpy as np
import pytest

from tessera.operators.separation import mean_silhouette
from tessera.plans.customers import customer_features, segment_customers


def plain_silhouette(x, own):
    scores = []
    for i, v in enumerate(x):
        squared = ((x - v) ** 2).sum(axis=1)
        same = (own == own[i]) & (np.arange(len(x)) != i)
        others = [squared[own == c].mean() for c in set(own.tolist()) - {own[i]}]
        a, b = (squared[same].mean() if same.any() else None), min(others, default=None)
        scores.append(0.0 if a is None or b is None or max(a, b) == 0 else (b - a) / max(a, b))
    return np.mean(scores)


@pytest.mark.parametrize("groups", [1, 2, 5])
def test_silhouette(spark, groups):
    """Uneven groups, one of a single vector, and equal vectors."""
    pick = np.random.default_rng(groups)
    x = np.concatenate([pick.normal(size=(60, 3)), np.ones((9, 3))])
    own = np.minimum(pick.integers(0, groups, len(x)), 3)
    if groups > 1:
        own[own == 0] = 1
        own[0] = 0
    table = spark.createDataFrame([(int(c), v.tolist()) for c, v in zip(own, x)], "cluster int, embedding array<double>")
    assert mean_silhouette(table) == pytest.approx(plain_silhouette(x, own), abs=1e-12)


def test_features_leave_out_unusable_orders(spark):
    day = dt.datetime(2024, 5, 1, 12)
    rows = [(1, 10.0, day), (1, 5.0, day - dt.timedelta(days=3)), (2, 7.0, day - dt.timedelta(days=1, hours=23))]
    rows += [(None, 1.0, day), (2, None, day), (2, math.nan, day), (2, math.inf, day), (2, 1.0, None), (3, math.nan, day)]
    table = spark.createDataFrame(rows, "o_custkey long, o_totalprice double, o_orderdate timestamp")
    assert sorted(map(tuple, customer_features(table).collect())) == [(1, 2, 15.0, 0), (2, 1, 7.0, 1)]


def test_clear_segments_are_found(spark):
    """Four made-up kinds of customers, far apart from each other."""
    newest = dt.datetime(2024, 5, 1)
    kinds = [(1, 10.0, 0), (1, 10.0, 300), (12, 10.0, 0), (1, 9000.0, 0)]
    rows = [
        (100 * kind + c, price + c / 10, newest - dt.timedelta(days=days + c % 3))
        for kind, (orders, price, days) in enumerate(kinds)
        for c in range(30)
        for _ in range(orders)
    ]
    table = spark.createDataFrame(rows, "o_custkey long, o_totalprice double, o_orderdate timestamp")
    segments, scores = segment_customers(table, range(3, 8))
    assert sorted(scores) == [3, 4, 5, 6, 7]
    found = segments.collect()
    assert len(found) == 120
    assert len({r["segment"] for r in found}) <= max(scores, key=lambda k: (scores[k], -k))
    empty, none = segment_customers(table.limit(0), range(3, 8))
    assert (empty.collect(), none) == ([], {})
