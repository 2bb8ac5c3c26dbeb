"""Small document tables that the tests build, odd rows included."""

from __future__ import annotations

import os
import random

import pytest

WORDS = "the of river stone bright übung señor naïve walk Green apple, morning. light's 42 x-ray".split()


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Ids and texts: null, empty, white space only, very long, repeated rows and repeated ids."""
    same = prose(1, 40)
    return [
        (1, same),
        (2, same),
        (2, same),
        (3, None),
        (4, ""),
        (5, " \n\t "),
        (6, prose(2, 30_000)),
        (7, "one"),
        (7, "\x1f odd \x1f\x1f separators\x1f"),
        (None, prose(3, 25)),
        (None, None),
        (-9, "  leading\n\nlines  and\ttabs   wide space "),
        *((i, prose(i, 5 + i % 60)) for i in range(20, 120)),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts as documents, with columns named like those of the operators' results."""
    rows = [(i, t, "fr", 1, "kept", True) for i, t in odd_texts]
    schema = "doc_id long, text string, lang string, failures int, fingerprint string, representative boolean"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")
