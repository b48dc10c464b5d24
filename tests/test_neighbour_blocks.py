"""Best-correlated movies found in blocks against dense vectors."""

import numpy as np
import pytest

from tessera.operators import neighbour_blocks as nb


def test_pair_sums_over_many_stretches(monkeypatch):
    """A movie whose products fill several stretches still gets one sum per pair."""
    monkeypatch.setattr(nb, "PRODUCTS", 7)
    pick = np.random.default_rng(3)
    matrix = pick.integers(0, 6, (40, 12)) * (pick.random((40, 12)) < 0.5)  # users, movies
    user, movie = np.nonzero(matrix)
    starts = nb.first_rows(user)
    own = np.flatnonzero(movie % 3 == 1)
    parts = list(nb.pair_sums(movie, matrix[user, movie].astype(float), starts, own, 12))
    got = {divmod(int(k), 12): s for keys, sums in parts for k, s in zip(keys, sums)}
    products = matrix.T @ matrix
    assert len(parts) > 3 and sum(len(keys) for keys, _ in parts) == len(got)
    assert got == {(a, b): products[a, b] for a in range(1, 12, 3) for b in range(a) if products[a, b]}
