"""Tokenizer file and small document tables for the corpus operators."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, digest string"


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def sentence():
    """Made-up prose: sentence(seed, words) is the same text for the same arguments."""
    def make(seed: int, words: int) -> str:
        chosen = random.Random(seed)
        return " ".join("".join(chosen.choice(["la", "ri", "mo", "te", "su", "ön"]) for _ in range(chosen.randint(1, 4)))
                        for _ in range(words))
    return make


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table of (doc_id, text) rows whose other columns are null or clash in name."""
    def make(rows):
        return spark.createDataFrame([(i, t, None, None, None, "x", None) for i, t in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_texts(sentence):
    """Null, empty, blank, short, repeated, very long and oddly spaced texts (made up for the tests)."""
    return [None, "", " ", "\n\t ", "one", "one two", "a  b ", " lead", "tail\n", sentence(1, 60), sentence(1, 60),
            "x" * 70_000, sentence(2, 30_000), "é́ 日本 語\u2009x", "the " * 300, "it's <|endoftext|> here", "A b C d E f"]
