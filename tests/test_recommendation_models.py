"""Block factorization, hidden-movie ranks and model errors against plain numpy."""

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest

from tessera.operators import als
from tessera.operators import evaluation as ev

FIELDS = "user_id long, movie_id long, rating double, rated_at timestamp"


@pytest.fixture(scope="module")
def ratings(spark):
    """Made-up ratings: one movie that nearly all users rated, one heavy user, equal times, missing times and a user with one rating."""
    pick = np.random.default_rng(11)
    rows = {}
    for user in range(60):
        for movie in {7, *pick.integers(0, 40, 39 if user == 3 else pick.integers(1, 9)).tolist()} - ({7} if user % 9 == 8 else set()):
            at = None if pick.random() < 0.1 else dt.datetime(2025, 1, 1 + int(pick.integers(0, 5)))
            rows[user, movie] = (user, movie, float(pick.integers(2, 11)) / 2, at)
    rows[99, 7] = (99, 7, 3.0, None)
    return list(rows.values())


def dense_als(rows, rank, reg, rounds, start):
    """Users and movies with their vectors, solved one by one."""
    movies, users = {m: np.array(start[m][:rank]) for m in {r[1] for r in rows}}, {}

    def solved(key, other, vectors):
        groups = {}
        for row in rows:
            groups.setdefault(row[key], []).append((vectors[row[other]], row[2]))
        found = {}
        for k, pairs in groups.items():
            y, r = (np.array(side) for side in zip(*pairs))
            found[k] = np.linalg.solve(y.T @ y + reg * np.eye(rank), y.T @ r)
        return found

    for _ in range(rounds):
        users = solved(0, 1, movies)
        movies = solved(1, 0, users)
    return users, movies


@pytest.fixture(scope="module")
def start(spark):
    ids = spark.range(100)
    return {row["id"]: row["v"] for row in ids.select("id", als.hashed_vector(ids["id"], 10, 31).alias("v")).collect()}


def split(rows):
    """Learned and hidden ratings by plain sorting."""
    groups, learned, hidden = {}, [], []
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    for own in groups.values():
        own = sorted(own, key=lambda r: (r[3] is not None, r[3] or dt.datetime.min, r[1]))
        last = len(own) - (len(own) > 1)
        learned, hidden = learned + own[:last], hidden + own[last:]
    return learned, hidden


def plain_rates(learned, hidden, score):
    """users, hits, hit_rate, mrr by ranking all movies for every user."""
    movies, total, hits = {r[1] for r in learned}, 0.0, 0
    for user, movie, *_ in hidden:
        open_to = movies - {r[1] for r in learned if r[0] == user}
        order = sorted(open_to, key=lambda m: (-score(user, m), m))[:10]
        if movie in order:
            hits, total = hits + 1, total + 1 / (order.index(movie) + 1)
    return len(hidden), hits, hits / len(hidden), total / len(hidden)


@pytest.mark.parametrize("block", [500_000, 7])
def test_hidden_movies_are_ranked_as_by_sorting(spark, ratings, start, block):
    learned, hidden = split(ratings)
    marked = ev.hide_latest(spark.createDataFrame(ratings, FIELDS))
    assert {tuple(r)[:2] for r in marked.where("hidden").collect()} == {r[:2] for r in hidden}

    users, movies = dense_als(learned, 5, 1.0, 2, start)
    movies = {m: movies[m - m % 2] if m - m % 2 in movies else v for m, v in movies.items()}  # pairs of movies that tie
    tables = [spark.createDataFrame([(i, v.tolist()) for i, v in side.items()], "id long, factors array<double>") for side in (users, movies)]
    train, held = marked.where("not hidden"), marked.where("hidden")
    ranks = {"factors": ev.factor_ranks(train, held, *tables, max_block=block), "popular": ev.popularity_ranks(train, held)}
    found = {row["method"]: tuple(row)[1:] for row in ev.hit_rates(held, ranks).collect()}
    count = lambda movie: sum(r[1] == movie for r in learned)
    dot = lambda user, movie: sum(float(a) * float(b) for a, b in zip(users[user], movies[movie]))
    assert found["factors"] == pytest.approx(plain_rates(learned, hidden, dot))
    assert found["popular"] == pytest.approx(plain_rates(learned, hidden, lambda _, movie: count(movie)))
