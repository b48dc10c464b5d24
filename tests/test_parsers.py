"""Line parsers on made-up odd lines: every line is either valid or rejected with its first failing check."""

import datetime as dt

import pytest

from tessera.sources import movie_lines as ml
from tessera.sources import points as pt
from tessera.sources import rating_lines as rl
from tessera.sources import tweet_lines as tl

# Made-up rating export lines covering the dirty forms the parser must handle.
RATING_LINES = [
    (1, "1::10::4::978300760", None),
    (2, " 2 :: 20 ::3.5::978300761\r", None),
    (3, "3::30::4.0", None),
    (4, "4::40::5::978300762::extra", None),
    (5, "007::040::+2::abc", None),
    (6, None, "empty"),
    (7, "   ", "empty"),
    (8, "5,50,4,978300760", "too_few_fields"),
    (9, "5::50", "too_few_fields"),
    (10, "x::50::4", "bad_id"),
    (11, "5::99999999999999999999::4", "bad_id"),
    (12, "5::-3::4", "bad_id"),
    (13, "5::50::four", "bad_rating"),
    (14, "5::50::NaN", "bad_rating"),
    (15, "5::50::", "bad_rating"),
    (16, "5::50::1e3", "bad_rating"),
    (17, "5::50::4.", "bad_rating"),
]


@pytest.fixture(scope="module")
def rating_lines(spark):
    return spark.createDataFrame([(n, line) for n, line, _ in RATING_LINES], "line_no long, line string")


def test_rating_rejects_and_reasons(rating_lines):
    got = {r.line_no: r.reason for r in rl.rating_rejects(rating_lines).collect()}
    want = {n: reason for n, _, reason in RATING_LINES if reason}
    assert got == want


def test_valid_ratings(rating_lines):
    got = {r.line_no: (r.user_id, r.movie_id, r.rating, r.rated_at) for r in rl.valid_ratings(rating_lines).collect()}
    t = lambda s: dt.datetime.fromtimestamp(s, dt.timezone.utc).replace(tzinfo=None)
    assert got == {
        1: (1, 10, 4.0, t(978300760)),
        2: (2, 20, 3.5, t(978300761)),
        3: (3, 30, 4.0, None),
        4: (4, 40, 5.0, t(978300762)),
        5: (7, 40, 2.0, None),
    }


def test_every_line_once(rating_lines):
    valid = {r.line_no for r in rl.valid_ratings(rating_lines).collect()}
    rejected = {r.line_no for r in rl.rating_rejects(rating_lines).collect()}
    assert not valid & rejected
    assert valid | rejected == {n for n, _, _ in RATING_LINES}


def test_catalogue_lowest_line_wins(spark):
    # Made-up catalogue lines.
    lines = spark.createDataFrame(
        [
            (1, "movieId::title::genres"),
            (2, '10::"Quoted" Title: Part 1, The (1999)  ::Drama|Comedy \r'),
            (3, "10::Later copy (2000)::Drama"),
            (4, "11::No genres (2001)"),
            (5, ""),
            (6, "12::Café (2002)::(no genres listed)"),
        ],
        "line_no long, line string",
    )
    got = sorted(tuple(r) for r in ml.catalogue(lines).collect())
    assert got == [
        (10, '"Quoted" Title: Part 1, The (1999)', "Drama|Comedy", 2),
        (12, "Café (2002)", "(no genres listed)", 6),
    ]
    reasons = {r.line_no: r.reason for r in ml.movie_rejects(lines).collect()}
    assert reasons == {1: "bad_id", 4: "too_few_fields", 5: "empty"}


# Made-up captured posts: ids above 2^53, strings, fractions, cut-off lines and non-objects.
TWEET_LINES = [
    (1, '{"id": 880000000000000001, "text": "a b", "created_at": "Wed Jan 06 12:00:00 +0000 2027"}', None),
    (2, '{"id": "880000000000000003", "text": "caf\\u00e9  x"}', None),
    (3, '{"id": 880000000000000001, "text": "later copy"}', None),
    (4, '{"id": 1.5, "text": "x"}', "bad_id"),
    (5, '{"id": 99999999999999999999, "text": "x"}', "bad_id"),
    (6, '{"id": "12a", "text": "x"}', "bad_id"),
    (7, '{"text": "no id"}', "bad_id"),
    (8, '{"id": 7, "text": null}', "bad_text"),
    (9, '{"id": 8}', "bad_text"),
    (10, '{"id": 9, "text": 5}', "bad_text"),
    (11, '{"id": 10, "text": "cut', "not_json"),
    (12, "[]", "not_object"),
    (13, "null", "not_object"),
    (14, '"text"', "not_object"),
    (15, '{"id": 880000000000000002, "text": "", "created_at": "bad date"}', None),
]


def test_tweet_parsing(spark):
    lines = spark.createDataFrame([(n, line) for n, line, _ in TWEET_LINES], "line_no long, line string")
    rejects = {r.line_no: r.reason for r in tl.tweet_rejects(lines).collect()}
    assert rejects == {n: reason for n, _, reason in TWEET_LINES if reason}
    got = {r.tweet_id: (r.text, r.created_at, r.line_no) for r in tl.tweets(lines).collect()}
    assert got == {
        880000000000000001: ("a b", dt.datetime(2027, 1, 6, 12, 0, 0), 1),
        880000000000000003: ("café  x", None, 2),
        880000000000000002: ("", None, 15),
    }


def test_point_validation(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, 0.5, 0.5),
        (1, 0.5, 0.5),  # exact repeat counts once
        (2, None, 1.0),
        (3, nan, 1.0),
        (4, inf, 1.0),
        (5, 0.1, 0.2),
        (5, 0.1, 0.3),  # conflicting coordinates: the whole id is rejected
        (6, -999.5, 1000.0),  # far outlier stays
    ]
    df = spark.createDataFrame(rows, "point_id long, x double, y double")
    assert sorted(tuple(r) for r in pt.valid_points(df).collect()) == [(1, 0.5, 0.5), (6, -999.5, 1000.0)]
    reasons = sorted((r.point_id, r.reason) for r in pt.point_rejects(df).collect())
    assert reasons == [(2, "missing"), (3, "not_finite"), (4, "not_finite"), (5, "conflict"), (5, "conflict")]


def test_only_complete_json_values_are_read(spark):
    # Made-up lines with something after the first value.
    good = '{"id": 5, "text": "a"}'
    lines = [good, good + " trailing", good + good, good + ", 1", "[] x", "[]", good + '], ["x"', '{"id": 6, "text": "a"', "", None]
    table = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    found = {r.line_no: r.reason for r in tl.parse_tweet_lines(table).collect()}
    assert found == {0: None, 5: "not_object"} | {i: "not_json" for i in (1, 2, 3, 4, 6, 7, 8, 9)}


def test_the_last_value_of_a_repeated_key_counts(spark):
    # Made-up posts with keys that occur twice, one of them cut off.
    lines = ['{"id": 1, "text": "a", "x": 1, "x": 2}', '{"id": 2, "text": "old", "text": "new"}', '{"id": 3, "text": "a", "user": {"id": 1, "id": 2}}', '{"id": 4, "id": 4, "text": "a"']
    table = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    found = {r.line_no: (r.text, r.reason) for r in tl.parse_tweet_lines(table).collect()}
    assert found == {0: ("a", None), 1: ("new", None), 2: ("a", None), 3: (None, "not_json")}
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
