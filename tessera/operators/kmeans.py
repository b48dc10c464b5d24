"""Lloyd's k-means over 2-D points, with a seeded hash start.

Design for scale:

* The start is the k smallest ``(h(seed:point_id), point_id)`` — a bounded
  top-k (``TakeOrderedAndProject``), never a global sort.
* Each round ships the k centres to the executors as literals inside one
  projection that computes all k distances and keeps the nearest with
  ``array_min`` over ``(distance, cluster)`` structs.  Points are never
  shuffled and never joined; ties go to the lowest cluster number because the
  struct order compares the cluster after the distance.
* The update is one grouped aggregation to at most k rows, combined map-side,
  and only those k rows come back to the driver.
* The points are persisted for the loop; the lineage does not grow because each
  round's plan only depends on the input and the literal centres.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import seeded_key_hash

Centres = list[tuple[int, float, float]]  # (cluster, x, y)


def sample_centres(points: DataFrame, k: int, seed: int = 31) -> DataFrame:
    """The first k points by ``(h(seed:point_id), point_id)``, numbered 1..k in that order."""
    if k < 1:
        raise ValueError("k must be at least 1")
    ordered = points.select(
        seeded_key_hash(seed, "point_id").alias("h"), "point_id", "x", "y"
    ).orderBy("h", "point_id")
    top = ordered.limit(k)
    return top.select(
        F.row_number().over(Window.orderBy("h", "point_id")).cast("int").alias("cluster"),
        "point_id",
        "x",
        "y",
    )


def collect_centres(centres: DataFrame, k: int | None = None) -> Centres:
    """Bring a bounded centre table (at most k rows) to the driver, in cluster order."""
    rows = sorted((int(r.cluster), float(r.x), float(r.y)) for r in centres.collect())
    if k is not None and len(rows) < k:
        raise ValueError(f"k={k} exceeds the number of valid points ({len(rows)})")
    return rows


def _distance(cx: float, cy: float) -> Column:
    dx = F.col("x") - F.lit(cx)
    dy = F.col("y") - F.lit(cy)
    return F.sqrt(dx * dx + dy * dy)


def centre_distances(points: DataFrame, centres: Centres) -> DataFrame:
    """One row per (point, centre): point_id, cluster, distance.  No join: k rows per point."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("cluster"), _distance(x, y).alias("distance")) for c, x, y in centres]
    )
    return points.select("point_id", F.inline(pairs))


def nearest(points: DataFrame, centres: Centres) -> DataFrame:
    """Each point with its nearest centre: the input columns plus cluster and distance."""
    best = _nearest_struct(centres)
    return points.withColumn("_best", best).select(
        *points.columns,
        F.col("_best.c").cast("int").alias("cluster"),
        F.col("_best.d").alias("distance"),
    )


def update_centres(assigned: DataFrame) -> DataFrame:
    """Mean of each non-empty cluster's members, with the member count."""
    return assigned.groupBy("cluster").agg(
        F.avg("x").alias("x"), F.avg("y").alias("y"), F.count(F.lit(1)).alias("n")
    )


def squared_error_to(assigned: DataFrame, centres: Centres) -> Column:
    """Per row squared distance to the given centre of its cluster."""
    cx = F.lit(None).cast("double")
    cy = F.lit(None).cast("double")
    for c, x, y in centres:
        cx = F.when(F.col("cluster") == c, F.lit(x)).otherwise(cx)
        cy = F.when(F.col("cluster") == c, F.lit(y)).otherwise(cy)
    dx = F.col("x") - cx
    dy = F.col("y") - cy
    return dx * dx + dy * dy


def _moved(old: Centres, new: Centres, tol: float) -> bool:
    before = {c: (x, y) for c, x, y in old}
    for c, x, y in new:
        ox, oy = before[c]
        if abs(x - ox) > tol * max(1.0, abs(ox)) or abs(y - oy) > tol * max(1.0, abs(oy)):
            return True
    return False


@dataclass
class KMeansRun:
    """Outcome of a k-means run; DataFrames stay lazy and distributed."""

    k: int
    points: DataFrame
    assigned_with: Centres  # centres used by the last assignment
    centres: Centres  # centres after the last update
    rounds: int
    converged: bool

    def assignment(self) -> DataFrame:
        """point_id, x, y, cluster, distance (distance to the centre it was assigned by)."""
        return nearest(self.points, self.assigned_with)

    def centre_table(self, spark) -> DataFrame:
        return spark.createDataFrame(self.centres, "cluster int, x double, y double")


def kmeans(
    points: DataFrame,
    k: int,
    seed: int = 31,
    max_iter: int = 25,
    tol: float = 1e-9,
    start: Centres | None = None,
) -> KMeansRun:
    """Lloyd's algorithm from the hashed start; stops when no coordinate moves by more
    than ``tol * max(1, |old|)`` or after ``max_iter`` rounds (confirming round included)."""
    pts = points.select("point_id", "x", "y").persist(StorageLevel.MEMORY_AND_DISK)
    centres = start if start is not None else collect_centres(sample_centres(pts, k, seed), k)
    used = centres
    converged = False
    rounds = 0
    for rounds in range(1, max_iter + 1):
        used = centres
        updated = sorted(
            (int(r.cluster), float(r.x), float(r.y))
            for r in update_centres(nearest(pts, used)).collect()
        )
        moved = _moved(used, updated, tol)
        centres = updated
        if not moved:
            converged = True
            break
    return KMeansRun(k, pts, used, centres, rounds, converged)


def kmeans_many(
    points: DataFrame,
    ks: list[int],
    seed: int = 31,
    max_iter: int = 25,
    tol: float = 1e-9,
) -> dict[int, KMeansRun]:
    """Independent k-means runs for several k over the same persisted points.

    Rounds of one run are sequential, but the runs do not depend on each other,
    so they are submitted as concurrent Spark jobs from a small thread pool and
    share the cluster instead of queueing.  The hashed start for k is the first
    k rows of the start for the largest k, so one bounded top-k serves all runs.
    """
    pts = points.select("point_id", "x", "y").persist(StorageLevel.MEMORY_AND_DISK)
    top = collect_centres(sample_centres(pts, max(ks), seed), max(ks))
    with ThreadPoolExecutor(max_workers=len(ks)) as pool:
        futures = {k: pool.submit(kmeans, pts, k, seed, max_iter, tol, top[:k]) for k in ks}
        return {k: f.result() for k, f in futures.items()}


def _nearest_struct(centres: Centres) -> Column:
    return F.array_min(
        F.array(*[F.struct(_distance(x, y).alias("d"), F.lit(c).alias("c")) for c, x, y in centres])
    )


def fit_summaries(runs: dict[int, KMeansRun]) -> DataFrame:
    """fit_summary of several runs, one row per k."""
    out = None
    for k in sorted(runs):
        row = fit_summary(runs[k])
        out = row if out is None else out.unionByName(row)
    return out


def fit_summary(run: KMeansRun) -> DataFrame:
    """k, rounds, converged, clusters and the SSE against the final centres (one row)."""
    assigned = run.assignment()
    return assigned.agg(F.sum(squared_error_to(assigned, run.centres)).alias("sse")).select(
        F.lit(run.k).cast("int").alias("k"),
        F.lit(run.rounds).cast("int").alias("rounds"),
        F.lit(run.converged).alias("converged"),
        F.lit(len(run.centres)).cast("int").alias("clusters"),
        F.coalesce("sse", F.lit(0.0)).alias("sse"),
    )


def centre_column(centres: Centres, axis: int) -> Column:
    """The given centre coordinate (1 for x, 2 for y) of each row's cluster."""
    out = F.lit(None).cast("double")
    for row in centres:
        out = F.when(F.col("cluster") == row[0], F.lit(row[axis])).otherwise(out)
    return out


def cluster_summary(run: KMeansRun) -> DataFrame:
    """Per non-empty cluster: size, final centre, SSE and largest member distance to it."""
    assigned = run.assignment()
    sq = squared_error_to(assigned, run.centres)
    return (
        assigned.groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("size"), F.sum(sq).alias("sse"), F.max(sq).alias("max_sq"))
        .select(
            "cluster",
            "size",
            centre_column(run.centres, 1).alias("cx"),
            centre_column(run.centres, 2).alias("cy"),
            "sse",
            F.sqrt("max_sq").alias("max_distance"),
        )
    )
