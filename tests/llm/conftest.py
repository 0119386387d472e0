"""Documents with everything that a text column can hold."""

import os
import random

import pytest

from shelfmart.llm.vocabulary import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, size string, blob string, part string"


def make_documents(spark, texts, sources=("a", "b", None)):
    """Ids are places; the last four columns have names that operators use for their own."""
    rows = [(i, t, "en", sources[i % len(sources)], None if t is None else len(t), "x", "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    """Texts made up for the tests: null, empty, white space of all kinds, rare letters, very long words and texts."""
    rng = random.Random(3)
    chars = [chr(c) for c in [*range(0x250), 0x1C, 0x85, 0x3A3, 0x4E2D, 0x1F600, 0xA7CE, 0x2003, 0x3000, 0x301]]
    words = ["alpha", "beta", "gamma", "Delta", "don't", "tail,", "end.", "naïve", "x1", "#tag", "ΑΣ", "straße."]
    return [None, "", " ", "\n\n\t ", "a", "<|endoftext|>", "x<|endoftext|> <|startoftext|>y", "q" * 3000, "zq " * 4000,
            *["".join(rng.choices(chars, k=rng.randint(1, 80))) for _ in range(60)],
            *[" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(60)], " ".join(rng.choices(words, k=30_000))]


@pytest.fixture(scope="session")
def odd(spark):
    return make_documents(spark, odd_texts()).repartition(3, "doc_id").cache()


@pytest.fixture(scope="session")
def empty(odd):
    return odd.limit(0)


@pytest.fixture(scope="session")
def byte_bpe():
    return tokenizer_file("byte_bpe_50k.json", os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def word_bpe():
    return tokenizer_file("word_bpe_49k.json", os.environ["TOKENIZER_DIR"])
