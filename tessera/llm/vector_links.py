"""Near-duplicate vectors by quantised tile products.

Vectors are dealt into blocks, and each pair of blocks is a tile that one task compares.
Within a tile, vectors are scaled to whole numbers from -127 to 127, whose products are
exact.  What scaling has cost each vector is known, so every cosine has a bound on its
error; only pairs that may reach the threshold are computed again in double precision.
Nothing at or above the threshold is missed.

All pairs of distinct vectors are compared, so the work grows with their square; equal
vectors are compared once.  Vectors that are null, zero or hold null or non-finite
components, and rows without an id, link with nothing.  Vectors of different lengths
don't link.  Each repeated row counts as one more vector.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import stored
from tessera.llm.components import connected_components, local_components

#: Rows of a tile product held at once.
STRIP = 512


class Block:
    """Unit vectors in double precision, their whole-number form and how far the two are apart."""

    def __init__(self, values: list, copies: np.ndarray):
        self.sizes, self.copies = np.array([len(v) for v in values]), copies
        self.unit = np.zeros((len(values), self.sizes.max(initial=1)))
        for row, value in zip(self.unit, values):
            row[: len(value)] = value
        self.unit /= np.abs(self.unit).max(1, keepdims=True)
        self.unit /= np.linalg.norm(self.unit, axis=1, keepdims=True)
        self.scale = np.abs(self.unit).max(1) / 127
        whole = np.rint(self.unit / self.scale[:, None])
        self.error = np.linalg.norm(self.unit - whole * self.scale[:, None], axis=1)
        self.whole = whole.astype(np.int8)


def tile_links(a: Block, b: Block, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs with a cosine of at least ``threshold``."""
    width = min(a.unit.shape[1], b.unit.shape[1])
    right = b.whole[:, :width].astype(np.float32).T
    found = []
    for start in range(0, len(a.whole), STRIP):
        rows = slice(start, start + STRIP)
        near = np.zeros((len(a.whole[rows]), len(b.whole)), np.float32)
        for k in range(0, width, 1024):  # sums of so many products are exact in single precision
            near += a.whole[rows, k : min(k + 1024, width)].astype(np.float32) @ right[k : k + 1024]
        near *= b.scale.astype(np.float32)
        # |uv - u'v'| <= |u||v - v'| + |u - u'||v'|, with |u| = 1 and |v'| <= 1 + |v - v'|
        slack = b.error[None].astype(np.float32) + (a.error[rows, None] * (1 + b.error.max(initial=0)) + 1e-5).astype(np.float32)
        near *= a.scale[rows, None].astype(np.float32)
        near += slack
        x, y = np.nonzero(near >= np.float32(threshold))
        x += start
        for i in range(0, len(x), 50_000):
            p, q = x[i : i + 50_000], y[i : i + 50_000]
            exact = np.einsum("ij,ij->i", a.unit[p, :width], b.unit[q, :width])
            good = (exact >= threshold) & (a.sizes[p] == b.sizes[q])
            found.append((p[good], q[good]))
    if not found:
        return np.zeros(0, int), np.zeros(0, int)
    return tuple(np.concatenate(side) for side in zip(*found))


def link_vectors(
    spark: SparkSession, vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", threshold: float = 0.9, block_rows: int = 4096
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id (smallest id reachable) and kept (whether that is its own)."""
    vectors = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = vectors.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = stored(distinct, spark, "distinct-vectors")
    n_blocks = -(-distinct.count() // block_rows) or 1

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        own, other = divmod(key[0].as_py(), n_blocks)
        block, ids = rows["block"].to_numpy(), rows["first_id"].to_numpy()
        sides = []
        for side in dict.fromkeys((own, other)):
            at = np.flatnonzero(block == side)
            part = rows.take(at)
            sides.append((at, Block([np.asarray(v.values) for v in part["embedding"]], part["copies"].to_numpy())))
        (at_a, a), (at_b, b) = sides[0], sides[-1]
        x, y = tile_links(a, b, threshold) if len(at_a) and len(at_b) else (np.zeros(0, int),) * 2
        if own == other:
            x, y = x[x < y], y[x < y]
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, at_a[x], b.copies[y])
        np.add.at(links, at_b[y], a.copies[x])
        order = np.argsort(ids, kind="stable")
        place = np.argsort(order)
        roots = ids[order][local_components(len(ids), place[at_a[x]], place[at_b[y]])[place]]
        has = links > 0
        return pa.table({"first_id": ids[has], "links": links[has], "root": roots[has]})

    tiles = F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)), lambda j: F.least("block", j) * n_blocks + F.greatest("block", j))
    dealt = distinct.withColumn("block", F.pmod(F.xxhash64("first_id", "embedding"), F.lit(n_blocks)).cast("int")).withColumn("tile", F.explode(tiles))
    found = stored(dealt.groupBy("tile").applyInArrow(compare, "first_id long, links long, root long"), spark, "vector-links")
    components = connected_components(spark, found.select("first_id", "root"))
    links = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    known = (
        distinct.join(links, "first_id", "left")
        .join(components, F.col("first_id") == F.col("node"), "left")
        .select(F.col("embedding").alias("value"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("reached"))
    )
    joined = vectors.withColumn("usable", usable).join(known, F.col("usable") & (F.col("embedding") == F.col("value")), "left")
    component = F.coalesce("reached", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")
    )
