"""Parse the raw rating export (``user::movie::rating::time`` lines).

Each line is split on the two-character separator ``::`` and every field is
trimmed of ASCII white space.  A line is valid when it has at least three
fields, the user and movie fields are digit strings that fit a BIGINT, and the
rating field is a finite decimal number.  A fourth all-digit field is the
rating time in epoch seconds.  Invalid lines are not dropped silently: they are
kept with the first reason they fail, so the valid rows and the rejects
together cover every line exactly once.

Parsing is a single narrow projection, so it stays inside whole-stage codegen
and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.rows import keep_rows
from tessera.functions.text import bigint_digits, decimal_number, is_digits, trim_ascii

RATING_COLUMNS = ["line_no", "user_id", "movie_id", "rating", "rated_at"]
REJECT_COLUMNS = ["line_no", "line", "reason"]

# Epoch seconds must stay below year 10000 to be a timestamp at all.
_MAX_EPOCH_SECONDS = 253402300800


def _epoch_seconds(field: Column) -> Column:
    secs = F.when(is_digits(field), field.try_cast("bigint"))
    return F.when(secs < _MAX_EPOCH_SECONDS, F.timestamp_seconds(secs))


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """All lines with their parsed fields and ``reason`` (NULL when valid).

    The split happens once; the fields, types and reason are derived from it in
    later projections, so the optimizer keeps one split per line.
    """
    split = lines.select("line_no", "line", F.split(F.col("line"), "::", -1).alias("parts"))
    fields = split.select(
        "line_no",
        "line",
        F.size("parts").alias("n_fields"),
        *[trim_ascii(F.get(F.col("parts"), i)).alias(f"f{i}") for i in range(4)],
    )
    typed = fields.select(
        "line_no",
        "line",
        "n_fields",
        bigint_digits(F.col("f0")).alias("user_id"),
        bigint_digits(F.col("f1")).alias("movie_id"),
        decimal_number(F.col("f2")).alias("rating"),
        _epoch_seconds(F.col("f3")).alias("rated_at"),
    )
    reason = (
        F.when(F.col("line").isNull() | (trim_ascii(F.col("line")) == ""), F.lit("empty"))
        .when(F.col("n_fields") < 3, F.lit("too_few_fields"))
        .when(F.col("user_id").isNull() | F.col("movie_id").isNull(), F.lit("bad_id"))
        .when(F.col("rating").isNull(), F.lit("bad_rating"))
    )
    return typed.select(
        "line_no", "line", "user_id", "movie_id", "rating", "rated_at", reason.alias("reason")
    )


def valid_ratings(lines: DataFrame) -> DataFrame:
    """One typed row per valid line: the ratings table."""
    return keep_valid(parse_rating_lines(lines))


def keep_valid(parsed: DataFrame) -> DataFrame:
    return keep_rows(parsed, F.col("reason").isNull(), RATING_COLUMNS)


def keep_rejects(parsed: DataFrame) -> DataFrame:
    return keep_rows(parsed, F.col("reason").isNotNull(), REJECT_COLUMNS)


def rating_rejects(lines: DataFrame) -> DataFrame:
    """One row per rejected line with the line as stored and its first failing check."""
    return keep_rejects(parse_rating_lines(lines))


# ---------------------------------------------------------------------------
# The same parse in DuckDB SQL, over a view named rating_lines.  It states the
# rules independently of the Spark plan and is used to test it.
WS_SQL = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"

RATING_PARSE_CTE = f"""
rl_split AS (
  SELECT line_no, line, string_split(line, '::') AS parts FROM rating_lines
),
rl_fields AS (
  SELECT line_no, line, len(parts) AS n_fields,
         trim(parts[1], {WS_SQL}) AS f1, trim(parts[2], {WS_SQL}) AS f2,
         trim(parts[3], {WS_SQL}) AS f3, trim(parts[4], {WS_SQL}) AS f4
  FROM rl_split
),
rl_typed AS (
  SELECT line_no, line, n_fields,
         CASE WHEN regexp_full_match(f1, '[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(f2, '[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS movie_id,
         CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+([.][0-9]+)?')
               AND isfinite(TRY_CAST(f3 AS DOUBLE)) THEN TRY_CAST(f3 AS DOUBLE) END AS rating,
         CASE WHEN regexp_full_match(f4, '[0-9]+') AND TRY_CAST(f4 AS HUGEINT) < 253402300800
              THEN make_timestamp(CAST(f4 AS BIGINT) * 1000000) END AS rated_at
  FROM rl_fields
),
rl_checked AS (
  SELECT *,
         CASE WHEN line IS NULL OR trim(line, {WS_SQL}) = '' THEN 'empty'
              WHEN n_fields < 3 THEN 'too_few_fields'
              WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id'
              WHEN rating IS NULL THEN 'bad_rating' END AS reason
  FROM rl_typed
),
ratings AS (
  SELECT line_no, user_id, movie_id, rating, rated_at FROM rl_checked WHERE reason IS NULL
)"""

READ_RATING_LINES_SQL = f"""
WITH {RATING_PARSE_CTE}
SELECT line_no, user_id, movie_id, rating, rated_at FROM ratings
"""

RATING_LINE_REJECTS_SQL = f"""
WITH {RATING_PARSE_CTE}
SELECT line_no, line, reason FROM rl_checked WHERE reason IS NOT NULL
"""
