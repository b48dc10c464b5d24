"""Point grouping jobs: validate, seed, assign, iterate, report and write.

Every function takes ``(spark, data_dir)`` with ``data_dir`` holding the Parquet
table ``points``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import kmeans as km
from tessera.session import computed_once, new_work_dir, read_table
from tessera.sources import membership_file as mf
from tessera.sources import point_lines as pl
from tessera.sources import points as pt


def load_valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return pt.valid_points(read_table(spark, data_dir, "points"))


def validate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per usable point id; rejected rows go to point_rejects."""
    return load_valid_points(spark, data_dir)


def point_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return pt.point_rejects(read_table(spark, data_dir, "points"))


def sample_centres(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 31) -> DataFrame:
    valid = load_valid_points(spark, data_dir)
    km.collect_centres(km.sample_centres(valid, k, seed), k)  # k above the point count is an error
    return km.sample_centres(valid, k, seed)


def _start(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 31):
    valid = load_valid_points(spark, data_dir)
    return valid, km.collect_centres(km.sample_centres(valid, k, seed), k)


def point_centre_distances(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    valid, centres = _start(spark, data_dir, k)
    return km.centre_distances(valid, centres)


def assign_points(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    valid, centres = _start(spark, data_dir, k)
    return km.nearest(valid, centres).select("point_id", "cluster", "distance")


def point_centroids(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    valid, centres = _start(spark, data_dir, k)
    return km.update_centres(km.nearest(valid, centres))


def point_sse(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """SSE after one round: each point against the updated centre of its cluster."""
    run = km.kmeans(load_valid_points(spark, data_dir), k, max_iter=1)
    assigned = run.assignment()
    return assigned.agg(
        F.count(F.lit(1)).alias("points"),
        F.coalesce(F.sum(km.squared_error_to(assigned, run.centres)), F.lit(0.0)).alias("sse"),
    )


def run_point_kmeans(spark: SparkSession, data_dir: str, k: int = 5) -> km.KMeansRun:
    return km.kmeans(load_valid_points(spark, data_dir), k)


def point_kmeans(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Final cluster of every valid point."""
    return run_point_kmeans(spark, data_dir, k).assignment().select("point_id", "cluster")


def point_kmeans_job(spark: SparkSession, data_dir: str, out_dir: str, k: int = 5) -> DataFrame:
    """The full job: cluster, write the assignment and the membership file, return the fit."""
    run = run_point_kmeans(spark, data_dir, k)
    run.assignment().select("point_id", "cluster").write.mode("overwrite").parquet(
        f"{out_dir}/assignment"
    )
    _write_members(run, out_dir)
    return km.fit_summary(run)


def _write_members(run: km.KMeansRun, out_dir: str) -> None:
    members = mf.membership(run.assignment(), "point_id")
    mf.write_membership_file(mf.point_membership_lines(members), f"{out_dir}/membership")


def points_file_kmeans(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 5) -> DataFrame:
    """Raw point lines to clusters: point_id, x, y and cluster of every readable point.

    Writes the unreadable lines (``rejects``), the membership file (``membership``) and the
    fit with its squared error (``fit``) to ``out_dir``, or to a new work folder.
    """
    out_dir = out_dir or new_work_dir(spark, "points-file-kmeans")
    parsed = pl.parse_point_lines(read_table(spark, data_dir, "point_lines"))
    pl.point_line_rejects(parsed).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    run = km.kmeans(computed_once(pl.line_points(parsed)), k)
    _write_members(run, out_dir)
    km.fit_summary(run).write.mode("overwrite").parquet(f"{out_dir}/fit")
    return run.assignment().select("point_id", "x", "y", "cluster")


def point_kmeans_fit(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return km.fit_summary(run_point_kmeans(spark, data_dir, k))


def point_sse_by_k(spark: SparkSession, data_dir: str, ks=(3, 4, 5, 6, 7)) -> DataFrame:
    """Independent k-means fits for each k, one row per k (runs share their scans)."""
    return km.fit_summaries(km.kmeans_many(load_valid_points(spark, data_dir), list(ks)))


def point_membership(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    run = run_point_kmeans(spark, data_dir, k)
    return mf.membership(run.assignment(), "point_id").select("cluster", "size", "ids")


def point_cluster_examples(spark: SparkSession, data_dir: str, k: int = 5, n: int = 5) -> DataFrame:
    """The n lowest point ids of each cluster (a per-group limit, planned as WindowGroupLimit)."""
    assigned = run_point_kmeans(spark, data_dir, k).assignment()
    w = Window.partitionBy("cluster").orderBy("point_id")
    return (
        assigned.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= n)
        .select("cluster", "point_id", "x", "y")
    )


def write_point_membership(spark: SparkSession, data_dir: str, path: str | None = None, k: int = 5) -> DataFrame:
    """Write the membership text file (to a new work folder unless ``path`` is given) and return its lines."""
    run = run_point_kmeans(spark, data_dir, k)
    lines = mf.point_membership_lines(mf.membership(run.assignment(), "point_id"))
    return mf.written_lines(lines, path or new_work_dir(spark, "point-membership"))


def point_cluster_summary(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return km.cluster_summary(run_point_kmeans(spark, data_dir, k))


# ---------------------------------------------------------------------------
# DuckDB SQL for the first k-means round (k = 5, seed 31), over a view named
# points; each query restates its rule independently of the Spark plan.

START_CTE = f"""{pt.VALID_POINTS_CTE},
hashed AS (
  SELECT point_id, x, y,
         ('0x' || substr(md5('31:' || point_id::VARCHAR), 1, 8))::BIGINT AS h
  FROM valid_points
),
centres AS (
  SELECT row_number() OVER (ORDER BY h, point_id)::INTEGER AS cluster, point_id, x, y
  FROM hashed ORDER BY h, point_id LIMIT 5
),
distances AS (
  SELECT p.point_id, c.cluster,
         sqrt((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y)) AS distance
  FROM valid_points p CROSS JOIN centres c
),
assigned AS (
  SELECT point_id, cluster, distance FROM (
    SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY distance, cluster) AS rn
    FROM distances) WHERE rn = 1
),
centroids AS (
  SELECT a.cluster, avg(p.x) AS x, avg(p.y) AS y, count(*) AS n
  FROM assigned a JOIN valid_points p USING (point_id) GROUP BY a.cluster
)"""

SAMPLE_CENTRES_SQL = f"""
WITH {START_CTE}
SELECT cluster, point_id, x, y FROM centres
"""

POINT_CENTRE_DISTANCES_SQL = f"""
WITH {START_CTE}
SELECT point_id, cluster, distance FROM distances
"""

ASSIGN_POINTS_SQL = f"""
WITH {START_CTE}
SELECT point_id, cluster, distance FROM assigned
"""

POINT_CENTROIDS_SQL = f"""
WITH {START_CTE}
SELECT cluster, x, y, n FROM centroids
"""

POINT_SSE_SQL = f"""
WITH {START_CTE}
SELECT count(*) AS points,
       sum((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y)) AS sse
FROM assigned a JOIN valid_points p USING (point_id) JOIN centroids c USING (cluster)
"""
