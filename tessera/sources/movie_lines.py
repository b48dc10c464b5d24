"""Parse the raw movie catalogue (``movie::title (year)::genre|genre`` lines).

A line is valid when it splits on ``::`` into at least three fields and the
first, trimmed of ASCII white space, is a digit string that fits a BIGINT.
Title and genres are trimmed at both ends and otherwise kept exactly.  When
several valid lines name one movie id the lowest line number wins, which is a
single grouped ``min`` over a struct led by the line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.rows import keep_rows
from tessera.functions.text import bigint_digits, trim_ascii
from tessera.sources.rating_lines import WS_SQL

CATALOGUE_COLUMNS = ["movie_id", "title", "genres", "line_no"]


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """All catalogue lines with parsed fields and ``reason`` (NULL when valid)."""
    split = lines.select("line_no", "line", F.split(F.col("line"), "::", -1).alias("parts"))
    fields = split.select(
        "line_no",
        "line",
        F.size("parts").alias("n_fields"),
        bigint_digits(trim_ascii(F.get(F.col("parts"), 0))).alias("movie_id"),
        trim_ascii(F.get(F.col("parts"), 1)).alias("title"),
        trim_ascii(F.get(F.col("parts"), 2)).alias("genres"),
    )
    reason = (
        F.when(F.col("line").isNull() | (trim_ascii(F.col("line")) == ""), F.lit("empty"))
        .when(F.col("n_fields") < 3, F.lit("too_few_fields"))
        .when(F.col("movie_id").isNull(), F.lit("bad_id"))
    )
    return fields.select("line_no", "line", "movie_id", "title", "genres", reason.alias("reason"))


def catalogue(lines: DataFrame) -> DataFrame:
    """One entry per movie id, from its lowest valid line."""
    valid = keep_rows(
        parse_movie_lines(lines), F.col("reason").isNull(), ["movie_id", "title", "genres", "line_no"]
    )
    first = F.min(F.struct("line_no", "title", "genres")).alias("first")
    return valid.groupBy("movie_id").agg(first).select(
        "movie_id", "first.title", "first.genres", "first.line_no"
    )


def movie_rejects(lines: DataFrame) -> DataFrame:
    """Catalogue lines that cannot be read, with the first failing check."""
    return keep_rows(
        parse_movie_lines(lines), F.col("reason").isNotNull(), ["line_no", "line", "reason"]
    )


CATALOGUE_CTE = f"""
ml_split AS (
  SELECT line_no, line, string_split(line, '::') AS parts FROM movie_lines
),
ml_valid AS (
  SELECT line_no,
         TRY_CAST(trim(parts[1], {WS_SQL}) AS BIGINT) AS movie_id,
         trim(parts[2], {WS_SQL}) AS title,
         trim(parts[3], {WS_SQL}) AS genres
  FROM ml_split
  WHERE len(parts) >= 3 AND regexp_full_match(trim(parts[1], {WS_SQL}), '[0-9]+')
    AND TRY_CAST(trim(parts[1], {WS_SQL}) AS BIGINT) IS NOT NULL
),
catalogue AS (
  SELECT movie_id, arg_min(title, line_no) AS title, arg_min(genres, line_no) AS genres,
         min(line_no) AS line_no
  FROM ml_valid GROUP BY movie_id
)"""

READ_MOVIE_LINES_SQL = f"""
WITH {CATALOGUE_CTE}
SELECT movie_id, title, genres, line_no FROM catalogue
"""
