"""The corpus operators over the tables of a data folder, with production settings.

Each function takes the session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``embeddings.parquet`` and ``pages.parquet``, reads whole tables and returns one row per
document, piece or vector.  Tokenizer files come from the folder in TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import held_out, rows_with, stored
from tessera.llm.language_profiles import identify_language, learn_profiles
from tessera.llm.line_frequency import line_frequency_rules
from tessera.llm.piece_lattice import segment_pieces
from tessera.llm.secret_scan import scan_secrets
from tessera.llm.sequence_packing import pack_documents
from tessera.llm.shingle_groups import group_documents
from tessera.llm.source_divergence import source_divergence
from tessera.llm.token_transducer import count_tokens
from tessera.llm.toxicity import learn_toxicity, score_toxicity
from tessera.llm.trusted_perplexity import judge_quality
from tessera.llm.vector_links import link_vectors
from tessera.llm.warc_archive import read_warc, write_warc
from tessera.session import new_work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def trusted_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that people have labelled as good."""
    return stored(rows_with(docs, table(spark, data_dir, "labels").where("quality = 1"), "doc_id"), spark, "trusted-documents")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repeat counts of each document, and whether rules and shared lines leave it in."""
    return line_frequency_rules(spark, table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; the quarter of documents marked held_out taught the model nothing."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = learn_toxicity(docs, table(spark, data_dir, "labels"), ~held_out(F.col("doc_id")))
    return score_toxicity(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector with its number of near duplicates (cosine 0.9 or more) and its group."""
    return link_vectors(spark, table(spark, data_dir, "embeddings"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its number of four-word shingles and its group of near duplicates (Jaccard 0.85 or more)."""
    return group_documents(spark, table(spark, data_dir, "documents"), words=4, percent=85).select("doc_id", "n_shingles", "component_id")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; the quarter marked held_out taught the profiles nothing."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))), "text", "lang", F.col("doc_id"))
    return identify_language(docs.drop("lang"), profiles).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of each document under a model of trusted text, its language's limit, and whether it is kept."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return judge_quality(spark, docs, trusted_documents(spark, docs, data_dir)).select("doc_id", "lang", "perplexity", "perplexity_limit", "kept")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every tokenized document with its place in a sequence of at most 1,024 tokens."""
    return pack_documents(spark, table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of bytes and tokens of each document, and whether it is over 2,048 tokens."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file("word_bpe_49k.json")).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in each document."""
    return scan_secrets(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text", "redacted")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four best segmentations of each document into pieces, with their scores and sizes."""
    return segment_pieces(table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model")).drop("text")


#: The date that records bear, for the pages come without one.
ARCHIVE_DATE = "2025-01-01T00:00:00Z"


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, digest and kind of the record of each page, read back from the WARC archive that all pages are written to."""
    folder = new_work_dir(spark, "page-archive")
    write_warc(spark, table(spark, data_dir, "pages"), folder, ARCHIVE_DATE)
    page_id, refers_to = (F.col(name).cast("long").alias(name) for name in ("page_id", "refers_to"))
    return read_warc(spark, folder, payloads=False).select(page_id, "payload_bytes", "payload_digest", "record_type", refers_to)


def source_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source in each language, how far the others' vocabularies are from its own, and its ten most typical terms."""
    return source_divergence(spark, table(spark, data_dir, "documents").select("text", "lang", "source"))
