import os
import re

import pytest

#: Made-up documents for the tests: nulls, no words, one word, copies, repeated ids and a very long text.
WORDS = "the old harbour lamp keeps its slow green light over nine quiet boats while rain falls on the far stone wall tonight".split()


def sentence(seed: int, length: int) -> str:
    return " ".join(WORDS[(seed * 7 + i * i + i * seed) % len(WORDS)] + str((seed + i) % 13) for i in range(length))


def odd_rows() -> list[tuple]:
    long = sentence(3, 30_000)
    return [
        (1, sentence(1, 80), "en"), (2, sentence(1, 80), "en"), (2, sentence(2, 60), None), (3, None, "en"), (4, "", None),
        (5, " \n\t ", "de"), (6, "single", "de"), (7, long, "en"), (8, long + " end", "en"), (None, sentence(5, 70), "en"),
        (9, "ÉTÉ Été été — naïve", "fr"), (10, sentence(1, 80), "en"), (11, "12 34 !!", "en"),
    ]


@pytest.fixture(scope="session")
def odd(spark):
    """Odd documents, with extra columns named like those that jobs add."""
    rows = [(*row, "x", 1, True, "y") for row in odd_rows()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int, kept boolean, quality string")


@pytest.fixture(scope="session")
def empty(odd):
    return odd.where("false")


@pytest.fixture(scope="session")
def tokenizer():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def plain_words():
    return lambda text: re.findall(r"[^\x20\x09-\x0D]+", text or "")
