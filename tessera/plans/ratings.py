"""Rating-export jobs: parse, keep current ratings, describe them, find similar movies.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds the Parquet
tables ``rating_lines``, ``movie_lines`` and ``rating_requests``, and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import current as cur
from tessera.operators import pearson as pear
from tessera.operators import rating_stats as stats
from tessera.session import computed_once, read_table
from tessera.sources import movie_lines as ml
from tessera.sources import rating_lines as rl
from tessera.streaming import tables as tb


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rl.valid_ratings(read_table(spark, data_dir, "rating_lines"))


def load_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.current_ratings(load_ratings(spark, data_dir))


def load_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.catalogue(read_table(spark, data_dir, "movie_lines"))


def read_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings, one row per valid line."""
    return load_ratings(spark, data_dir)


def rating_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected rating line with its first failing check."""
    return rl.rating_rejects(read_table(spark, data_dir, "rating_lines"))


def ingest_rating_lines(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write ratings and the quarantine of rejected lines as Parquet tables."""
    parsed = rl.parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    rl.keep_valid(parsed).write.mode("overwrite").parquet(f"{out_dir}/ratings")
    rl.keep_rejects(parsed).write.mode("overwrite").parquet(f"{out_dir}/rating_rejects")


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current rating per (user, movie), the latest line winning."""
    return load_current(spark, data_dir)


def read_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue: one entry per movie id from its lowest valid line."""
    return load_catalogue(spark, data_dir)


def ingest_movie_lines(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the catalogue and the quarantine of unreadable lines."""
    lines = read_table(spark, data_dir, "movie_lines")
    ml.catalogue(lines).write.mode("overwrite").parquet(f"{out_dir}/catalogue")
    ml.movie_rejects(lines).write.mode("overwrite").parquet(f"{out_dir}/movie_rejects")


def rating_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rating_distinct_counts(
        spark, computed_once(load_current(spark, data_dir)), load_catalogue(spark, data_dir)
    )


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.movie_rating_stats(load_current(spark, data_dir), load_catalogue(spark, data_dir))


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.genre_rating_stats(load_current(spark, data_dir), load_catalogue(spark, data_dir))


def user_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.user_activity_stats(load_current(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rating_histogram(load_current(spark, data_dir))


def duplicate_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.duplicate_rating_pairs(load_ratings(spark, data_dir))


def movie_popularity_top(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return stats.movie_popularity_top(
        load_current(spark, data_dir), load_catalogue(spark, data_dir), n
    )


def user_rating_history(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    return stats.user_rating_history(
        load_current(spark, data_dir), load_catalogue(spark, data_dir), user_id
    )


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.request_coverage(
        read_table(spark, data_dir, "rating_requests"), load_current(spark, data_dir)
    )


def movie_pearson_scores(spark: SparkSession, data_dir: str, query_movie: int = 1) -> DataFrame:
    return pear.pearson_scores(computed_once(load_current(spark, data_dir)), query_movie)


def similar_movies(
    spark: SparkSession, data_dir: str, query_movie: int = 1, n: int = 5
) -> DataFrame:
    """The five movies most Pearson-correlated with the query movie, with catalogue data."""
    return pear.similar_movies(
        computed_once(load_current(spark, data_dir)), load_catalogue(spark, data_dir), query_movie, n
    )


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_distinct_raters(load_ratings(spark, data_dir))


def approx_rating_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_rating_median(load_current(spark, data_dir))


# ---------------------------------------------------------------------------
# The same queries in DuckDB SQL over views named after the raw tables; they
# restate each rule independently of the Spark plans and serve as test oracles.

CURRENT_CTE = f"""{rl.RATING_PARSE_CTE},
{ml.CATALOGUE_CTE},
current_ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY user_id, movie_id
                            ORDER BY rated_at DESC NULLS LAST, line_no DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, movie_id) AS n_lines
  FROM ratings
),
current AS (
  SELECT user_id, movie_id, rating, rated_at, n_lines FROM current_ranked WHERE rn = 1
)"""

CURRENT_RATINGS_SQL = f"""
WITH {CURRENT_CTE}
SELECT user_id, movie_id, rating, rated_at, n_lines FROM current
"""

RATING_DISTINCT_COUNTS_SQL = f"""
WITH {CURRENT_CTE}
SELECT (SELECT count(*) FROM ratings) AS lines,
       (SELECT count(*) FROM current) AS ratings,
       (SELECT count(DISTINCT user_id) FROM current) AS users,
       (SELECT count(DISTINCT movie_id) FROM current) AS movies,
       (SELECT count(DISTINCT movie_id) FROM current
         WHERE movie_id NOT IN (SELECT movie_id FROM catalogue)) AS uncatalogued
"""

MOVIE_RATING_STATS_SQL = f"""
WITH {CURRENT_CTE}
SELECT c.movie_id, count(*) AS n, avg(rating) AS mean,
       CASE WHEN count(*) > 1 THEN stddev_samp(rating) END AS stddev,
       min(rating) AS min, max(rating) AS max,
       min(rated_at) AS first_at, max(rated_at) AS last_at,
       any_value(k.title) AS title, any_value(k.genres) AS genres
FROM current c LEFT JOIN catalogue k USING (movie_id)
GROUP BY c.movie_id
"""

GENRE_RATING_STATS_SQL = f"""
WITH {CURRENT_CTE},
pieces AS (
  SELECT DISTINCT movie_id, g AS genre
  FROM catalogue, unnest(string_split(genres, '|')) AS t(g) WHERE g <> ''
),
per_movie AS (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM current GROUP BY movie_id)
SELECT genre, count(*) AS movies, sum(n)::BIGINT AS ratings, sum(total) / sum(n) AS mean
FROM pieces JOIN per_movie USING (movie_id)
GROUP BY genre
"""

USER_ACTIVITY_STATS_SQL = f"""
WITH {CURRENT_CTE}
SELECT user_id, count(*) AS n, sum(n_lines)::BIGINT AS lines, avg(rating) AS mean,
       min(rated_at) AS first_at, max(rated_at) AS last_at
FROM current GROUP BY user_id
"""

RATING_HISTOGRAM_SQL = f"""
WITH {CURRENT_CTE}
SELECT movie_id, rating, count(*) AS count FROM current GROUP BY movie_id, rating
"""

DUPLICATE_RATING_PAIRS_SQL = f"""
WITH {CURRENT_CTE},
ordered AS (
  SELECT *,
         row_number() OVER (PARTITION BY user_id, movie_id
                            ORDER BY rated_at ASC NULLS FIRST, line_no ASC) AS lo,
         row_number() OVER (PARTITION BY user_id, movie_id
                            ORDER BY rated_at DESC NULLS LAST, line_no DESC) AS hi
  FROM ratings
)
SELECT user_id, movie_id, count(*) AS lines, count(DISTINCT rating) AS values,
       (min(rating) = max(rating)
        AND (count(rated_at) = 0
             OR (count(rated_at) = count(*) AND min(rated_at) = max(rated_at)))) AS identical,
       max(CASE WHEN lo = 1 THEN rating END) AS first_rating,
       max(CASE WHEN hi = 1 THEN rating END) AS last_rating
FROM ordered GROUP BY user_id, movie_id HAVING count(*) > 1
"""

MOVIE_POPULARITY_TOP_SQL = f"""
WITH {CURRENT_CTE},
counts AS (SELECT movie_id, count(*) AS ratings FROM current GROUP BY movie_id),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY ratings DESC, movie_id) AS rank FROM counts
)
SELECT rank::INTEGER AS rank, r.movie_id, ratings,
       ratings / (SELECT count(*) FROM current) AS share, k.title
FROM ranked r LEFT JOIN catalogue k USING (movie_id)
WHERE rank <= 20
"""

USER_RATING_HISTORY_SQL = f"""
WITH {CURRENT_CTE}
SELECT c.movie_id, rating, rated_at, k.title, k.genres
FROM current c LEFT JOIN catalogue k USING (movie_id)
WHERE c.user_id = 1
"""

REQUEST_COVERAGE_SQL = f"""
WITH {CURRENT_CTE},
requests AS (SELECT DISTINCT ON (request_id) request_id, user_id, movie_id FROM rating_requests),
users AS (SELECT DISTINCT user_id FROM current),
movies AS (SELECT DISTINCT movie_id FROM current),
flags AS (
  SELECT r.request_id,
         r.user_id IS NULL OR r.movie_id IS NULL AS null_key,
         r.user_id IS NOT NULL AND u.user_id IS NULL AS unknown_user,
         r.movie_id IS NOT NULL AND m.movie_id IS NULL AS unknown_movie,
         u.user_id IS NOT NULL AND m.movie_id IS NOT NULL AS servable
  FROM requests r
  LEFT JOIN users u ON r.user_id = u.user_id
  LEFT JOIN movies m ON r.movie_id = m.movie_id
)
SELECT count(*) AS requests,
       (SELECT count(*) FROM rating_requests) - count(*) AS retries,
       count(*) FILTER (WHERE null_key) AS null_key,
       count(*) FILTER (WHERE unknown_user) AS unknown_user,
       count(*) FILTER (WHERE unknown_movie) AS unknown_movie,
       count(*) FILTER (WHERE servable) AS servable
FROM flags
"""

PEARSON_CTE = f"""{CURRENT_CTE},
n_users AS (SELECT count(DISTINCT user_id)::DOUBLE AS n FROM current),
moments AS (
  SELECT movie_id, sum(rating) AS sx, sum(rating * rating) AS sxx FROM current GROUP BY movie_id
),
query_ratings AS (SELECT user_id, rating AS rq FROM current WHERE movie_id = 1),
co AS (
  SELECT c.movie_id, sum(c.rating * q.rq) AS sxy, count(*) AS shared
  FROM current c JOIN query_ratings q USING (user_id) GROUP BY c.movie_id
),
query_moments AS (SELECT sx AS sy, sxx AS syy FROM moments WHERE movie_id = 1),
scores AS (
  SELECT m.movie_id,
         CASE WHEN n * sxx - sx * sx > 0 AND n * syy - sy * sy > 0
              THEN (n * coalesce(sxy, 0) - sx * sy)
                   / (sqrt(n * sxx - sx * sx) * sqrt(n * syy - sy * sy)) END AS score,
         coalesce(shared, 0) AS shared
  FROM moments m LEFT JOIN co USING (movie_id), n_users, query_moments
)"""

MOVIE_PEARSON_SCORES_SQL = f"""
WITH {PEARSON_CTE}
SELECT movie_id, score, shared FROM scores
"""

SIMILAR_MOVIES_SQL = f"""
WITH {PEARSON_CTE},
ranked AS (
  SELECT movie_id, score, row_number() OVER (ORDER BY score DESC, movie_id) AS rank
  FROM scores WHERE score IS NOT NULL AND movie_id <> 1
)
SELECT rank::INTEGER AS rank, r.movie_id, score, k.title, k.genres
FROM ranked r JOIN catalogue k USING (movie_id)
WHERE rank <= 5
"""


def merge_new_rating_lines(spark: SparkSession, data_dir: str, table_dir: str) -> DataFrame:
    """Merge the rating lines that arrived since the last run into a stored current-ratings table.

    Line numbers rise with arrival, so a run takes the lines above the highest one merged
    so far, writes their winners to a folder of its own and then records the run.  A run
    repeated after a failure writes the same folder anew, with all lines that have arrived
    by then.  Returns the table.
    """
    marker = f"{table_dir}/_runs"
    run, through = 0, None
    if tb.path_exists(spark, marker):
        last = spark.read.parquet(marker).agg(F.max("run"), F.max("through")).first()
        run, through = last[0] + 1, last[1]
    lines = read_table(spark, data_dir, "rating_lines")
    if through is not None:
        lines = lines.where(F.col("line_no") > F.lit(through))
    newest = lines.agg(F.max("line_no")).first()[0]
    if newest is not None:
        arrived = lines.where(F.col("line_no") <= F.lit(newest))
        tb.append_batch(cur.current_ratings_stored(rl.valid_ratings(arrived)), f"{table_dir}/current", run)
        spark.createDataFrame([(run, newest)], "run long, through long").write.mode("append").parquet(marker)
    return tb.read_merged(spark, f"{table_dir}/current", cur.merge_stored).select(*cur.CURRENT_COLUMNS)
