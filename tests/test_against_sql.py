"""Spark plans against independent DuckDB SQL, on the regular and the odd tables."""

import pytest

from tessera.plans import points as pp
from tessera.plans import ratings as rp
from tessera.sources import movie_lines as ml
from tessera.sources import points as pt
from tessera.sources import rating_lines as rl

from oracle import assert_same

CASES = [
    (rp.read_rating_lines, rl.READ_RATING_LINES_SQL),
    (rp.rating_line_rejects, rl.RATING_LINE_REJECTS_SQL),
    (rp.read_movie_lines, ml.READ_MOVIE_LINES_SQL),
    (rp.current_ratings, rp.CURRENT_RATINGS_SQL),
    (rp.rating_distinct_counts, rp.RATING_DISTINCT_COUNTS_SQL),
    (rp.movie_rating_stats, rp.MOVIE_RATING_STATS_SQL),
    (rp.genre_rating_stats, rp.GENRE_RATING_STATS_SQL),
    (rp.user_activity_stats, rp.USER_ACTIVITY_STATS_SQL),
    (rp.rating_histogram, rp.RATING_HISTOGRAM_SQL),
    (rp.duplicate_rating_pairs, rp.DUPLICATE_RATING_PAIRS_SQL),
    (rp.movie_popularity_top, rp.MOVIE_POPULARITY_TOP_SQL),
    (rp.user_rating_history, rp.USER_RATING_HISTORY_SQL),
    (rp.request_coverage, rp.REQUEST_COVERAGE_SQL),
    (rp.movie_pearson_scores, rp.MOVIE_PEARSON_SCORES_SQL),
    (rp.similar_movies, rp.SIMILAR_MOVIES_SQL),
    (pp.validate_points, pt.VALIDATE_POINTS_SQL),
    (pp.sample_centres, pp.SAMPLE_CENTRES_SQL),
    (pp.point_centre_distances, pp.POINT_CENTRE_DISTANCES_SQL),
    (pp.assign_points, pp.ASSIGN_POINTS_SQL),
    (pp.point_centroids, pp.POINT_CENTROIDS_SQL),
    (pp.point_sse, pp.POINT_SSE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(query(spark, data_dir), sql, data_dir)


from tessera.plans import tweets as tp

TWEET_CASES = [
    (tp.read_tweet_lines, tp.READ_TWEET_LINES_SQL),
    (tp.tweet_line_rejects, tp.TWEET_LINE_REJECTS_SQL),
    (tp.tweet_token_sets, tp.TWEET_TOKEN_SETS_SQL),
    (tp.resolve_seeds, tp.RESOLVE_SEEDS_SQL),
    (tp.tweet_medoid_distances, tp.TWEET_MEDOID_DISTANCES_SQL),
    (tp.assign_tweets, tp.ASSIGN_TWEETS_SQL),
    (tp.tweet_seed_objective, tp.TWEET_SEED_OBJECTIVE_SQL),
    (tp.tweet_exact_duplicates, tp.TWEET_EXACT_DUPLICATES_SQL),
    (tp.tweet_near_duplicate_pairs, tp.TWEET_NEAR_DUPLICATE_PAIRS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", TWEET_CASES, ids=[q.__name__ for q, _ in TWEET_CASES])
def test_post_queries_match_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(query(spark, data_dir), sql, data_dir)
