import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: nulls in every column, empty and blank texts, repeats, a very long text and columns with clashing names."""
    words = " ".join(f"word{i % 977}x{i}" for i in range(30_000))
    rows = [
        (1, "the quick brown fox jumps over the lazy dog and runs away", "en", "a"),
        (1, "the quick brown fox jumps over the lazy dog and runs away", "en", "a"),
        (2, None, None, None),
        (3, "", "en", None),
        (4, " \n\t ", None, "a"),
        (None, "text without an id but with some words in it", "en", "a"),
        (5, words, "en", "b"),
        (6, "漢字 é́ 👩‍👩‍👧 ½ ▁ <|endoftext|>", "xx", "b"),
    ]
    frame = spark.createDataFrame([(*row, 0.5, "own") for row in rows], "doc_id long, text string, lang string, source string, score double, spans string")
    return frame


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
