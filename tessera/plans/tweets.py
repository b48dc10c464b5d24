"""Post grouping jobs: parse captured JSON lines, tokenize, k-medoids, duplicates.

Every function takes ``(spark, data_dir)`` with ``data_dir`` holding the Parquet
table ``tweet_lines``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import jaccard as jc
from tessera.operators import simjoin as sj
from tessera.operators.kmedoids import kmedoids
from tessera.operators.medoid_exchange import exchange_medoids
from tessera.operators.stories import stories
from tessera.session import computed_once, new_work_dir, read_table
from tessera.sources import membership_file as mf
from tessera.sources import tweet_lines as tl
from tessera.sources.files import read_seed_file
from tessera.sources.seed_lines import seeds as seed_list

K = 25


def load_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.tweets(read_table(spark, data_dir, "tweet_lines"))


def load_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return jc.token_sets(load_tweets(spark, data_dir))


def read_tweet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text per post id, from its lowest valid line."""
    return load_tweets(spark, data_dir)


def tweet_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.tweet_rejects(read_table(spark, data_dir, "tweet_lines"))


def ingest_tweet_lines(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the tweets table and the quarantine of unreadable lines."""
    lines = read_table(spark, data_dir, "tweet_lines")
    tl.tweets(lines).write.mode("overwrite").parquet(f"{out_dir}/tweets")
    tl.tweet_rejects(lines).write.mode("overwrite").parquet(f"{out_dir}/tweet_rejects")


def tweet_token_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_sets(spark, data_dir)


def resolve_seeds(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    sets = load_sets(spark, data_dir)
    jc.collect_medoids(jc.seed_medoids(sets, k), k)  # fewer than k posts is an error
    return jc.seed_medoids(sets, k)


def _seeds(spark: SparkSession, data_dir: str, k: int = K):
    sets = load_sets(spark, data_dir)
    return sets, jc.collect_medoids(jc.seed_medoids(sets, k), k)


def tweet_medoid_distances(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    sets, seeds = _seeds(spark, data_dir, k)
    return jc.medoid_distances(sets, seeds)


def assign_tweets(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    sets, seeds = _seeds(spark, data_dir, k)
    return jc.assign(sets, seeds)


def tweet_seed_objective(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    sets, seeds = _seeds(spark, data_dir, k)
    return jc.objective(jc.assign(sets, seeds))


def _seed_members(sets: DataFrame, seeds) -> DataFrame:
    return jc.assign(sets, seeds, keep=("tokens",)).persist(StorageLevel.MEMORY_AND_DISK)


def medoid_candidates(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Per non-empty seed cluster: the later post of its closest member pair."""
    sets, seeds = _seeds(spark, data_dir, k)
    members = _seed_members(sets, seeds)
    rows = sj.closest_pairs(members)
    members.unpersist()
    return spark.createDataFrame(
        rows, "cluster int, candidate_id bigint, pair_low_id bigint, pair_distance double"
    )


def run_kmedoids(
    spark: SparkSession,
    data_dir: str,
    k: int = K,
    rule: str = "closest_pair",
    accept: str = "improving",
) -> jc.SweepResult:
    """Seed assignment, candidates from the seed membership, then one sweep of swaps."""
    sets = load_sets(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    seeds = jc.collect_medoids(jc.seed_medoids(sets, k), k)
    return kmedoids(sets, seeds, rule, accept)


def kmedoids_from_seed_file(
    spark: SparkSession,
    data_dir: str,
    seed_path: str,
    k: int = K,
    rule: str = "closest_pair",
    accept: str = "improving",
) -> jc.SweepResult:
    """The k-medoids job with its seeds read from a seed list file instead of the lowest ids."""
    sets = load_sets(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    seeds = jc.collect_medoids(jc.resolve_seed_ids(sets, read_seed_file(spark, seed_path, k)), k)
    return kmedoids(sets, seeds, rule, accept)


def read_seed_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster number and post id of every line of the seed list."""
    return seed_list(read_table(spark, data_dir, "seed_lines"))


def kmedoids_from_seed_list(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final cluster and distance of every post, grouped around the posts of the table ``seed_lines``.

    Writes the membership file (``membership``) and the fit (``fit``) to ``out_dir``, or to a
    new work folder.
    """
    out_dir = out_dir or new_work_dir(spark, "seeded-kmedoids")
    sets = load_sets(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    seeds = read_seed_list(spark, data_dir)
    run = kmedoids(sets, jc.collect_medoids(jc.resolve_seed_ids(sets, seeds), seeds.count()))
    _write_members(run, out_dir)
    kmedoids_fit(run, spark).write.mode("overwrite").parquet(f"{out_dir}/fit")
    return run.assignment()


def tweet_kmedoids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final cluster and distance of every post after the improving sweep."""
    return run_kmedoids(spark, data_dir).assignment()


def tweet_kmedoids_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sweep with the simple rules: second member as candidate and every swap kept."""
    return run_kmedoids(spark, data_dir, rule="second_member", accept="always").assignment()


def kmedoids_fit(run: jc.SweepResult, spark: SparkSession) -> DataFrame:
    final = run.assignment()
    sse = final.agg(F.coalesce(F.sum(F.col("distance") * F.col("distance")), F.lit(0.0)))
    head = spark.createDataFrame(
        [(run.seed_cost, run.cost, run.swaps_kept, [m[1] for m in run.medoids])],
        "seed_cost double, cost double, swaps_kept int, medoid_ids array<bigint>",
    )
    return head.select(
        "seed_cost", "cost", sse.scalar().alias("sse"), "swaps_kept", "medoid_ids"
    )


def tweet_kmedoids_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmedoids_fit(run_kmedoids(spark, data_dir), spark)


def tweet_kmedoids_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The full job: cluster, write the assignment and the membership file, return the fit."""
    run = run_kmedoids(spark, data_dir)
    run.assignment().write.mode("overwrite").parquet(f"{out_dir}/assignment")
    _write_members(run, out_dir)
    return kmedoids_fit(run, spark)


def _write_members(run: jc.SweepResult, out_dir: str) -> None:
    members = mf.membership(run.assignment(), "tweet_id")
    mf.write_membership_file(mf.tweet_membership_lines(members), f"{out_dir}/membership")


def tweet_cluster_medoid_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cluster with its final medoid and that post's text, unchanged."""
    medoids = spark.createDataFrame([(c, m) for c, m, _ in run_kmedoids(spark, data_dir).medoids], "cluster int, medoid_id bigint")
    texts = load_tweets(spark, data_dir).select(F.col("tweet_id").alias("medoid_id"), "text")
    return texts.join(F.broadcast(medoids), "medoid_id").select("cluster", "medoid_id", "text")


def tweet_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_kmedoids(spark, data_dir)
    return mf.membership(run.assignment(), "tweet_id").select("cluster", "size", "ids")


def write_tweet_membership(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the membership text file (to a new work folder unless ``path`` is given) and return its lines."""
    run = run_kmedoids(spark, data_dir)
    lines = mf.tweet_membership_lines(mf.membership(run.assignment(), "tweet_id"))
    return mf.written_lines(lines, path or new_work_dir(spark, "tweet-membership"))


def tweet_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cluster 1..k with its final medoid, size, summed distance and reposts."""
    run = run_kmedoids(spark, data_dir)
    texts = load_tweets(spark, data_dir).select("tweet_id", "text")
    per = (
        run.assignment()
        .join(texts, "tweet_id")
        .groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("size"),
            F.sum("distance").alias("cost"),
            F.sum(F.col("text").startswith("RT @").cast("long")).alias("reposts"),
        )
    )
    all_clusters = spark.createDataFrame(
        [(c, m) for c, m, _ in run.medoids], "cluster int, medoid_id bigint"
    )
    return all_clusters.join(per, "cluster", "left").select(
        "cluster",
        "medoid_id",
        F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        F.coalesce("cost", F.lit(0.0)).alias("cost"),
        F.coalesce("reposts", F.lit(0)).cast("long").alias("reposts"),
    )


def tweet_cluster_terms(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n tokens held by most members of each final cluster (empty token left out)."""
    run = run_kmedoids(spark, data_dir)
    sets = load_sets(spark, data_dir)
    counts = (
        run.assignment()
        .join(sets.select("tweet_id", "tokens"), "tweet_id")
        .select("cluster", F.explode("tokens").alias("token"))
        .where(F.col("token") != "")
        .groupBy("cluster", "token")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    w = Window.partitionBy("cluster").orderBy(F.desc("posts"), F.asc("token"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("cluster", "rank", "token", "posts")
    )


def tweet_kmedoids_converged(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = K) -> DataFrame:
    """Cluster, medoid and distance of every post, once no exchange of a medoid helps noticeably.

    Writes the membership file (``membership``) and the fit (``fit``: exchanges, cost before and
    after, squared error) to ``out_dir``, or to a new work folder.
    """
    out_dir = out_dir or new_work_dir(spark, "exchanged-medoids")
    sets = load_sets(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    run = exchange_medoids(sets, jc.collect_medoids(jc.seed_medoids(sets, k), k))
    sets.unpersist()
    assigned = computed_once(run.assignment())
    lines = mf.tweet_membership_lines(mf.membership(assigned, "tweet_id"))
    mf.write_membership_file(lines, f"{out_dir}/membership")
    fit = jc.objective(assigned).select(F.lit(run.swaps).alias("swaps"), F.lit(run.seed_cost).alias("seed_cost"), "cost", "sse")
    fit.write.mode("overwrite").parquet(f"{out_dir}/fit")
    return assigned


def tweet_stories(spark: SparkSession, data_dir: str, limit: float = 0.5) -> DataFrame:
    """The story of every post: the most similar earlier opener within ``limit``, or the post itself."""
    return stories(load_sets(spark, data_dir), limit)


def tweet_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of two or more posts with identical token sets."""
    sets = load_sets(spark, data_dir)
    return (
        sets.groupBy("tokens")
        .agg(
            F.min("tweet_id").alias("first_id"),
            F.count(F.lit(1)).alias("size"),
            F.sort_array(F.collect_list("tweet_id")).alias("ids"),
        )
        .where(F.col("size") >= 2)
        .select("first_id", "size", "ids")
    )


def tweet_near_duplicate_pairs(
    spark: SparkSession, data_dir: str, max_distance: float = 0.3
) -> DataFrame:
    return sj.near_duplicate_pairs(load_sets(spark, data_dir), max_distance)


def approx_near_duplicate_tweets(
    spark: SparkSession, data_dir: str, max_distance: float = 0.3
) -> DataFrame:
    return sj.approx_near_duplicate_pairs(load_sets(spark, data_dir), max_distance)


# ---------------------------------------------------------------------------
# DuckDB SQL over a view named tweet_lines, restating the post rules
# independently of the Spark plans; used as test oracles.

TWEETS_CTE = r"""
tl_json AS (
  SELECT line_no, TRY_CAST(line AS JSON) AS j FROM tweet_lines
),
tl_typed AS (
  SELECT line_no,
         j IS NOT NULL AS ok_json,
         json_type(j) AS kind,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_type(j, '$.id') END AS id_kind,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.id') END AS id_text,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_type(j, '$.text') END AS text_kind,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.text') END AS text_value,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.created_at') END AS created_raw
  FROM tl_json
),
tl_ids AS (
  SELECT *,
         CASE WHEN id_kind IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(id_text AS BIGINT)
              WHEN id_kind = 'VARCHAR' AND regexp_full_match(id_text, '[0-9]+')
              THEN TRY_CAST(id_text AS BIGINT) END AS tweet_id
  FROM tl_typed
),
tl_checked AS (
  SELECT line_no, tweet_id,
         CASE WHEN text_kind = 'VARCHAR' THEN text_value END AS text,
         CASE WHEN regexp_full_match(created_raw,
                   '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+]0000 [0-9]{4}')
              THEN try_strptime(substr(created_raw, 5), '%b %d %H:%M:%S +0000 %Y') END AS created_at,
         CASE WHEN NOT ok_json THEN 'not_json'
              WHEN kind <> 'OBJECT' THEN 'not_object'
              WHEN tweet_id IS NULL THEN 'bad_id'
              WHEN text_kind IS DISTINCT FROM 'VARCHAR' THEN 'bad_text' END AS reason
  FROM tl_ids
),
tweets AS (
  SELECT tweet_id, arg_min(text, line_no) AS text, arg_min(created_at, line_no) AS created_at,
         min(line_no) AS line_no
  FROM tl_checked WHERE reason IS NULL GROUP BY tweet_id
),
token_sets AS (
  SELECT tweet_id,
         CASE WHEN text <> '' AND regexp_replace(text, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE list_sort(list_distinct(regexp_split_to_array(
                     regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]'))) END AS tokens
  FROM tweets
),
seeds AS (
  SELECT row_number() OVER (ORDER BY tweet_id)::INTEGER AS cluster, tweet_id, tokens
  FROM token_sets ORDER BY tweet_id LIMIT 25
),
seed_distances AS (
  SELECT t.tweet_id, s.cluster,
         CASE WHEN len(t.tokens) + len(s.tokens) - len(list_intersect(t.tokens, s.tokens)) = 0 THEN 0.0
              ELSE 1.0 - len(list_intersect(t.tokens, s.tokens))::DOUBLE
                   / (len(t.tokens) + len(s.tokens) - len(list_intersect(t.tokens, s.tokens))) END AS distance
  FROM token_sets t CROSS JOIN seeds s
),
seed_assigned AS (
  SELECT tweet_id, cluster, distance FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY distance, cluster) AS rn
    FROM seed_distances) WHERE rn = 1
)"""

READ_TWEET_LINES_SQL = f"""
WITH {TWEETS_CTE}
SELECT tweet_id, text, created_at, line_no FROM tweets
"""

TWEET_LINE_REJECTS_SQL = f"""
WITH {TWEETS_CTE}
SELECT line_no, reason FROM tl_checked WHERE reason IS NOT NULL
"""

TWEET_TOKEN_SETS_SQL = f"""
WITH {TWEETS_CTE}
SELECT tweet_id, tokens, len(tokens)::INTEGER AS n_tokens FROM token_sets
"""

RESOLVE_SEEDS_SQL = f"""
WITH {TWEETS_CTE}
SELECT cluster, tweet_id, tokens FROM seeds
"""

TWEET_MEDOID_DISTANCES_SQL = f"""
WITH {TWEETS_CTE}
SELECT tweet_id, cluster, distance FROM seed_distances
"""

ASSIGN_TWEETS_SQL = f"""
WITH {TWEETS_CTE}
SELECT tweet_id, cluster, distance FROM seed_assigned
"""

TWEET_SEED_OBJECTIVE_SQL = f"""
WITH {TWEETS_CTE}
SELECT count(*) AS posts, sum(distance) AS cost, sum(distance * distance) AS sse FROM seed_assigned
"""

TWEET_EXACT_DUPLICATES_SQL = f"""
WITH {TWEETS_CTE}
SELECT min(tweet_id) AS first_id, count(*) AS size, list_sort(list(tweet_id)) AS ids
FROM token_sets GROUP BY tokens HAVING count(*) >= 2
"""

TWEET_NEAR_DUPLICATE_PAIRS_SQL = f"""
WITH {TWEETS_CTE},
pairs AS (
  SELECT a.tweet_id AS low_id, b.tweet_id AS high_id,
         len(list_intersect(a.tokens, b.tokens)) AS shared,
         len(a.tokens) + len(b.tokens) - len(list_intersect(a.tokens, b.tokens)) AS union_size
  FROM token_sets a JOIN token_sets b ON a.tweet_id < b.tweet_id
  WHERE len(a.tokens) > 0 AND len(b.tokens) > 0
)
SELECT low_id, high_id, 1.0 - shared::DOUBLE / union_size AS distance, shared::INTEGER AS shared
FROM pairs WHERE 1.0 - shared::DOUBLE / union_size <= 0.3
"""
