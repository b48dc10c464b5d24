"""From raw documents to packed training sequences.

Five stages, each over everything the one before it kept: documents in no known language
go, then those that trusted text makes improbable, then all but one of each group of near
duplicates; secrets are blacked out, and what is left is packed into sequences.  Every
stage is written as Parquet in the shared work folder before the next one reads it.

A stage returns the columns of documents (doc_id, text, lang, source, n_chars); only the
last one returns pieces of documents with their places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import queries
from tessera.llm.common import stored
from tessera.llm.language_profiles import UNDETERMINED, identify_language, learn_profiles
from tessera.llm.secret_scan import scan_secrets
from tessera.llm.sequence_packing import pack_documents
from tessera.llm.shingle_groups import group_documents
from tessera.llm.trusted_perplexity import judge_quality

#: A document nearer than this to no language profile is in none of the languages.
LEAST_LANGUAGE_SCORE = 0.15


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the learned languages, with that language in ``lang``."""
    profiles = learn_profiles(docs, "text", "lang", F.col("doc_id"))
    found = identify_language(docs, profiles).where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose perplexity under the model of trusted text is usual for their language."""
    return judge_quality(spark, docs, queries.trusted_documents(spark, docs, data_dir)).where("kept").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id.

    Rows are told apart by id and text, so different texts with one id don't go together, and
    rows without an id go if a near duplicate stays.  Of equal rows one stays.  Documents
    without words have no duplicates.
    """
    groups = group_documents(spark, docs).where("component is not null")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash"))["row_hash"].alias("chosen")
    rows = groups.join(groups.groupBy("component").agg(first), "component").groupBy("row_hash").agg(F.first("chosen").alias("chosen"), F.count("*").alias("n"))
    rows = stored(rows.where("n > 1 or row_hash <> chosen"), spark, "repeated-documents")
    marked = docs.withColumn("row_hash", F.xxhash64("doc_id", "text"))
    repeated = marked.join(rows.where("row_hash = chosen").select("row_hash"), "row_hash", "left_semi").dropDuplicates(["row_hash"])
    return marked.join(rows.select("row_hash"), "row_hash", "left_anti").unionByName(repeated).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    found = scan_secrets(docs).withColumn("text", F.col("redacted"))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_documents(spark, docs, queries.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents.parquet`` in ``data_dir``."""
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), spark, name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
