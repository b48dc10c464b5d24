"""Registered jobs on the small tables against independent NumPy / pure Python versions."""

import hashlib
import itertools

import numpy as np
import pytest

from tessera.plans import points as pp
from tessera.plans import tweets as tp


def h(s: str) -> int:
    return int(hashlib.md5(s.encode()).hexdigest()[:8], 16)


def test_point_kmeans_matches_numpy(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    pts = sorted((r.point_id, r.x, r.y) for r in pp.validate_points(spark, data_dir).collect())
    ids = np.array([p[0] for p in pts])
    xy = np.array([[p[1], p[2]] for p in pts])
    order = sorted(range(len(pts)), key=lambda i: (h(f"31:{ids[i]}"), ids[i]))[:5]
    centres = {c + 1: xy[i].copy() for c, i in enumerate(order)}
    rounds, converged = 0, False
    for rounds in range(1, 26):
        labels = np.array(list(centres))
        d = np.sqrt(((xy[:, None, :] - np.array([centres[c] for c in labels])[None, :, :]) ** 2).sum(-1))
        assign = labels[np.argmin(d, axis=1)]
        new = {c: xy[assign == c].mean(axis=0) for c in labels if (assign == c).any()}
        moved = any(
            abs(new[c][j] - centres[c][j]) > 1e-9 * max(1.0, abs(centres[c][j])) for c in new for j in range(2)
        )
        centres = new
        if not moved:
            converged = True
            break
    sse = sum(((xy[assign == c] - v) ** 2).sum() for c, v in centres.items())
    fit = pp.point_kmeans_fit(spark, data_dir).first()
    assert (fit.rounds, fit.converged, fit.clusters) == (rounds, converged, len(centres))
    assert fit.sse == pytest.approx(sse, rel=1e-9)
    got = {r.point_id: r.cluster for r in pp.point_kmeans(spark, data_dir).collect()}
    assert got == dict(zip(ids.tolist(), assign.tolist()))


def jac(a, b):
    a, b = set(a), set(b)
    u = len(a | b)
    return 0.0 if u == 0 else 1.0 - len(a & b) / u


def test_tweet_kmedoids_matches_python(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    sets = {r.tweet_id: list(r.tokens) for r in tp.tweet_token_sets(spark, data_dir).collect()}
    ids = sorted(sets)
    seeds = ids[:25]

    def assign(medoids):
        out = {}
        for t in ids:
            out[t] = min((jac(sets[t], sets[m]), c) for c, m in enumerate(medoids, start=1))
        return out

    def cost(a):
        return sum(d for d, _ in a.values())

    first = assign(seeds)
    members = {}
    for t, (_, c) in first.items():
        members.setdefault(c, []).append(t)
    candidates = {}
    for c, ms in members.items():
        if len(ms) == 1:
            candidates[c] = ms[0]
        else:
            candidates[c] = min((jac(sets[a], sets[b]), a, b) for a, b in itertools.combinations(sorted(ms), 2))[2]
    medoids = list(seeds)
    current = cost(first)
    for c in sorted(candidates):
        trial = list(medoids)
        trial[c - 1] = candidates[c]
        tc = cost(assign(trial))
        if tc < current - 1e-9 * max(1.0, current):
            medoids, current = trial, tc
    final = assign(medoids)
    fit = tp.tweet_kmedoids_fit(spark, data_dir).first()
    assert fit.medoid_ids == medoids
    assert fit.cost == pytest.approx(current)
    assert fit.seed_cost == pytest.approx(cost(first))
    got = {r.tweet_id: (r.cluster, r.distance) for r in tp.tweet_kmedoids(spark, data_dir).collect()}
    assert {t: c for t, (c, _) in got.items()} == {t: c for t, (_, c) in final.items()}
