"""Small dense linear algebra for per-key least squares, batched in Arrow.

Each key's normal equations arrive as the packed upper triangle of a symmetric
rank x rank matrix plus a right-hand side.  A scalar pandas UDF receives a whole
Arrow batch of them and solves all systems with one ``numpy.linalg.solve``
call, so Python runs once per batch, not once per key.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def triangle_index(rank: int) -> list[tuple[int, int]]:
    """(i, j) pairs of the packed upper triangle, by rows."""
    return [(i, j) for i in range(rank) for j in range(i, rank)]


def ridge_solver(rank: int, reg: float):
    """A pandas UDF (gram, rhs) -> x solving (G + reg*I) x = b for every row."""
    iu = np.triu_indices(rank)

    @F.pandas_udf("array<double>")
    def solve(gram: pd.Series, rhs: pd.Series) -> pd.Series:
        n = len(gram)
        if n == 0:
            return pd.Series([], dtype=object)
        g = np.stack(gram.to_numpy()).astype(np.float64)
        b = np.stack(rhs.to_numpy()).astype(np.float64)
        a = np.zeros((n, rank, rank))
        a[:, iu[0], iu[1]] = g
        a = a + np.transpose(a, (0, 2, 1)) - a * np.eye(rank)
        a += reg * np.eye(rank)
        x = np.linalg.solve(a, b[:, :, None])[:, :, 0]
        return pd.Series(list(x))

    return solve


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length double arrays; NULL if either is NULL."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)
