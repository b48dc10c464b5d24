"""Parse captured posts: one JSON document per line.

Lines are parsed into Spark's VARIANT type, which keeps JSON integers exact as
64-bit values and records the JSON type of every field.  That lets the parser
accept an ``id`` given as a JSON integer or as a string of digits, reject
fractions, exponents and out-of-range numbers, and never pass an 18-digit id
through a double.  A line whose JSON is cut off, is not an object, or lacks a
usable ``id`` or ``text`` is kept aside with the first reason it fails.

Repeated captures of one post id keep the lowest line number, a single grouped
``min`` over a struct led by the line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.rows import keep_rows
from tessera.functions.text import bigint_digits
from tessera.session import setting

TWEET_COLUMNS = ["tweet_id", "text", "created_at", "line_no"]

# JSON integer kinds as a VARIANT reports them.
_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse_tweet_lines(lines: DataFrame) -> DataFrame:
    """All captured lines with ``tweet_id``, ``text``, ``created_at`` and ``reason``.

    Each line is parsed into a VARIANT once; the fields and their JSON kinds are
    read from that value in later projections.
    """
    # The parser stops after the first value, so the line is read as the first element of a list
    # whose second and last one is known; then nothing else can stand on the line.
    mark = F.md5("line")
    with setting(lines.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):  # the last value of a repeated key counts
        listed = lines.select("line_no", mark.alias("mark"), F.try_parse_json(F.concat(F.lit("["), "line", F.lit(',"'), mark, F.lit('"]'))).alias("list"))
    whole = (F.try_variant_get("list", "$[1]", "string") == F.col("mark")) & F.variant_get("list", "$[2]", "variant").isNull()
    parsed = listed.select("line_no", F.when(whole, F.variant_get("list", "$[0]", "variant")).alias("doc"))
    parts = parsed.select(
        "line_no",
        F.col("doc").isNull().alias("bad_json"),
        F.schema_of_variant("doc").alias("kind"),
        F.variant_get("doc", "$.id", "variant").alias("id_var"),
        F.variant_get("doc", "$.text", "variant").alias("text_var"),
        F.try_variant_get("doc", "$.created_at", "string").alias("created_raw"),
    )
    id_kind = F.schema_of_variant("id_var")
    tweet_id = F.when(
        id_kind.isin(*_INTEGER_KINDS), F.try_variant_get("id_var", "$", "bigint")
    ).when(id_kind == "STRING", bigint_digits(F.try_variant_get("id_var", "$", "string")))
    text_ok = F.coalesce(F.schema_of_variant("text_var") == "STRING", F.lit(False))
    created_raw = F.col("created_raw")
    # 'Www Mmm dd HH:mm:ss +0000 yyyy': the weekday cannot be parsed, so it is skipped.
    created_at = F.when(
        created_raw.rlike(r"^[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}$"),
        F.try_to_timestamp(F.substring(created_raw, 5, 100), F.lit("MMM dd HH:mm:ss Z yyyy")),
    )
    fields = parts.select(
        "line_no",
        "bad_json",
        F.coalesce(F.col("kind").startswith("OBJECT"), F.lit(False)).alias("is_object"),
        tweet_id.alias("tweet_id"),
        text_ok.alias("text_ok"),
        F.when(text_ok, F.try_variant_get("text_var", "$", "string")).alias("text"),
        created_at.alias("created_at"),
    )
    reason = (
        F.when(F.col("bad_json"), F.lit("not_json"))
        .when(~F.col("is_object"), F.lit("not_object"))
        .when(F.col("tweet_id").isNull(), F.lit("bad_id"))
        .when(~F.col("text_ok"), F.lit("bad_text"))
    )
    return fields.select("line_no", "tweet_id", "text", "created_at", reason.alias("reason"))


def tweets(lines: DataFrame) -> DataFrame:
    """One row per post id, from its lowest valid line."""
    return first_capture(parse_tweet_lines(lines))


def first_capture(parsed: DataFrame) -> DataFrame:
    """Valid parsed lines reduced to one row per post id, the lowest line number winning."""
    valid = keep_rows(parsed, F.col("reason").isNull(), ["tweet_id", "line_no", "text", "created_at"])
    first = F.min(F.struct("line_no", "text", "created_at")).alias("first")
    return valid.groupBy("tweet_id").agg(first).select(
        "tweet_id", "first.text", "first.created_at", "first.line_no"
    )


def tweet_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot be read, with the first failing check."""
    return keep_rejects(parse_tweet_lines(lines))


def keep_rejects(parsed: DataFrame) -> DataFrame:
    return keep_rows(parsed, F.col("reason").isNotNull(), ["line_no", "reason"])
