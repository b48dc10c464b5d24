"""Jobs that start from raw seed, point and matrix lines or embedding vectors, against plain Python.

All lines and vectors are made up for the tests.
"""

import numpy as np
import pytest
from tessera.plans import movies, points, tweets, vectors
from tessera.sources import matrix_lines, point_lines, seed_lines


def numbered(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string")


def test_seed_lines_keep_their_order_and_long_ids(spark):
    got = seed_lines.seeds(numbered(spark, ["900000000000000003,", " 900000000000000001, \r", "x,", "7"])).orderBy("cluster").collect()
    assert [tuple(r) for r in got] == [(1, 900000000000000003), (2, 900000000000000001), (3, None), (4, 7)]


def test_point_lines(spark):
    lines = ["id\tx\ty", "1\t0.5\t1.5e-01\r", "2 -.5 3. extra", "", " 3\t1\t1", "4\t1", "5\tNaN\t1", "6\t1\t1e999", "7\t1\t1", "7\t1\t2", "1\t0.5\t0.15"]
    parsed = point_lines.parse_point_lines(numbered(spark, lines))
    assert sorted(map(tuple, point_lines.line_points(parsed).collect())) == [(1, 0.5, 0.15), (2, -0.5, 3.0)]
    rejects = {r.line_no: r.reason for r in point_lines.point_line_rejects(parsed).collect()}
    assert rejects == {1: "bad_id", 4: "bad_id", 5: "bad_id", 6: "bad_y", 7: "bad_x", 8: "bad_y", 9: "conflict", 10: "conflict"}


def test_matrix_lines(spark):
    lines = ["10 1 0 5", "11 1 0", "12 1 ? 5", "13 1  5", "10 2 2 2", "14 0 0 0 \r", "", "x 1 2 3"]
    parsed = matrix_lines.parse_matrix_lines(numbered(spark, lines))
    assert sorted((r.id, r.features) for r in matrix_lines.item_vectors(parsed).collect()) == [(10, [1, 0, 5]), (14, [0, 0, 0])]
    rejects = {r.line_no: r.reason for r in matrix_lines.matrix_rejects(parsed).collect()}
    assert rejects == {2: "too_short", 3: "bad_rating", 4: "bad_rating", 7: "bad_id", 8: "bad_id"}


def test_matrix_similar_movies_matches_numpy(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    found = {r.id: np.array(r.features) for r in movies.read_item_matrix(spark, data_dir).collect()}
    scores = sorted((-np.corrcoef(found[1], v)[0, 1], i) for i, v in found.items() if i != 1 and v.std() > 0)
    got = movies.matrix_similar_movies(spark, data_dir).orderBy("rank").collect()
    assert got
    for row in got:
        score, movie = scores[row["rank"] - 1]
        assert row["movie_id"] == movie and row["score"] == pytest.approx(-score, abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embedding_kmeans_matches_numpy(spark, data_root, folder):
    from hashlib import md5

    data_dir = f"{data_root}/{folder}"
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()
    rows = [(r.vec_id, np.array(r.embedding, float)) for r in rows if r.embedding is not None]
    rows = sorted((i, v) for i, v in rows if len(v) == 64 and np.isfinite(v).all())
    x = np.stack([v for _, v in rows])
    first = sorted((int(md5(f"31:{i}".encode()).hexdigest()[:8], 16), i, n) for n, (i, _) in enumerate(rows))[:10]
    centres = {c: x[n] for c, (_, _, n) in enumerate(first, 1)}

    def nearest():
        names = sorted(centres)
        d = np.stack([np.linalg.norm(x - centres[c], axis=1) for c in names], 1)
        return np.array(names)[d.argmin(1)], d.min(1)

    for _ in range(5):
        cluster, _ = nearest()
        centres = {c: x[cluster == c].mean(0) for c in sorted(set(cluster))}
    cluster, distance = nearest()
    got = vectors.embedding_kmeans(spark, data_dir).orderBy("vec_id").collect()
    assert [(r.vec_id, r.cluster) for r in got] == [(i, c) for (i, _), c in zip(rows, cluster)]
    assert np.allclose([r.distance for r in got], distance)


def test_points_file_job(spark, data_root, tmp_path):
    got = points.points_file_kmeans(spark, f"{data_root}/sf0.001", str(tmp_path)).collect()
    members = [line.split(" : ") for r in spark.read.text(f"{tmp_path}/membership").collect() for line in [r.value] if line[0].isdigit()]
    listed = {int(i): int(c) for c, ids in members for i in ids.split(" ,") if i}
    assert listed == {r.point_id: r.cluster for r in got}
    centres = {c: np.mean([(r.x, r.y) for r in got if r.cluster == c], 0) for c in set(listed.values())}
    sse = sum(((np.array([r.x, r.y]) - centres[r.cluster]) ** 2).sum() for r in got)
    assert spark.read.parquet(f"{tmp_path}/fit").first().sse == pytest.approx(sse, rel=1e-6)
    total = spark.read.parquet(f"{data_root}/sf0.001/point_lines.parquet").count()
    assert len(got) + spark.read.parquet(f"{tmp_path}/rejects").count() <= total


def test_kmedoids_from_seed_list(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    got = tweets.kmedoids_from_seed_list(spark, data_dir, str(tmp_path))
    assert got.count() == got.select("tweet_id").distinct().count() == tweets.load_tweets(spark, data_dir).count()
    fit = spark.read.parquet(f"{tmp_path}/fit").first()
    assert fit.cost <= fit.seed_cost and len(fit.medoid_ids) == tweets.read_seed_list(spark, data_dir).count()
    assert sum(r.distance for r in got.collect()) == pytest.approx(fit.cost)


def test_medoid_texts(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    got = tweets.tweet_cluster_medoid_texts(spark, data_dir).orderBy("cluster").collect()
    assert [r.medoid_id for r in got] == tweets.tweet_kmedoids_fit(spark, data_dir).first().medoid_ids
    texts = {r.tweet_id: r.text for r in tweets.load_tweets(spark, data_dir).collect()}
    assert all(r.text == texts[r.medoid_id] for r in got)


def test_movie_rejects(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    stored = {r.line_no: r.line for r in spark.read.parquet(f"{data_dir}/movie_lines.parquet").collect()}
    got = {r.line_no: (r.line, r.reason) for r in movies.movie_rejects(spark, data_dir).collect()}
    for no, line in stored.items():
        parts = line.split("::")
        digits = parts[0].strip(" \t\n\x0b\f\r")
        reason = "empty" if not line.strip(" \t\n\x0b\f\r") else "too_few_fields" if len(parts) < 3 else None if digits.isascii() and digits.isdigit() else "bad_id"
        assert got.get(no) == ((line, reason) if reason else None)
