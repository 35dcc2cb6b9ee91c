"""Language of texts by rank-order profiles of character n-grams.

Each language's profile lists its most frequent n-grams in order. A document's own list
is compared with every profile by how far each n-gram is out of its place.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.staging import ready_workers

GAPS = re.compile(r"[\W\d_]+")
SPACE = ord(" ")
#: N-grams in a language's profile, and at most in a document's.
PROFILE = 400
UNKNOWN = "und"
#: A text in one of the languages scores at least this share of what its language's documents typically do.
TYPICAL_SHARE = 0.5
LETTERS_AT_ONCE = 1 << 18


def added_up(grams: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams, ascending, and their summed counts."""
    distinct, at = np.unique(np.concatenate(grams), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(times), len(distinct)).astype(np.int64)


@cache
def in_words() -> np.ndarray:
    """For every character's number, whether the character belongs to a word."""
    found = np.ones(sys.maxunicode + 1, bool)
    for gap in GAPS.finditer("".join(map(chr, range(len(found))))):
        found[gap.start() : gap.end()] = False
    return found


def spaced_words(text: str) -> np.ndarray:
    """The characters of a text's words as numbers, with one space before, between and after the words.

    Looking characters up in a table is several times faster than replacing the gaps with a pattern.
    """
    letters = np.frombuffer(f" {text} ".encode("utf-32-le", errors="replace"), "<u4")
    word = in_words()[letters]
    kept = np.append(word[:-1] | word[1:], True)  # of each gap, only the last character
    return np.where(word, letters, np.uint32(SPACE))[kept]


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The runs of one to three characters in a text's words, each with a space around it, and their counts.

    An n-gram is a number, 21 bits for each character. There are none without a letter.
    """
    lower = (text or "").lower()
    if not any(map(str.isalpha, lower)):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    letters = spaced_words(lower)
    grams, times = [], []
    for first in range(0, len(letters), LETTERS_AT_ONCE):
        three = letters[first : first + LETTERS_AT_ONCE + 2].astype(np.int64)
        one, two = three[:LETTERS_AT_ONCE], three[: LETTERS_AT_ONCE + 1]
        pairs = two[:-1] << 21 | two[1:]
        runs = three[:-2] << 42 | three[1:-1] << 21 | three[2:]
        found = np.concatenate([one[one != SPACE], pairs, runs[three[1:-1] != SPACE]])
        distinct, counts = np.unique(found, return_counts=True)
        grams.append(distinct)
        times.append(counts)
    return (grams[0], times[0]) if len(grams) == 1 else added_up(grams, times)


def language_profiles(documents: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, list[int]]:
    """The ``PROFILE`` most frequent n-grams of every language, counted over all given documents.

    Ties go by the n-gram itself. Rows without a language or a text teach nothing. Only the
    finished profiles, a few hundred numbers for each language, reach the driver.
    """
    ready_workers(documents.sparkSession)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                waiting, held = [gram_counts(None)], 0
                for text in texts:
                    waiting.append(gram_counts(text))
                    held += len(waiting[-1][0])
                    if held > LETTERS_AT_ONCE:
                        waiting, held = [added_up(*map(list, zip(*waiting, strict=True)))], 0
                grams, times = added_up(*map(list, zip(*waiting, strict=True)))
                if len(grams):
                    yield pd.DataFrame({"lang": lang, "gram": grams, "times": times})

    texts = documents.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    totals = texts.mapInPandas(counted, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "gram"))
    ranked = totals.withColumn("rank", rank).where(F.col("rank") <= PROFILE)
    profiles = ranked.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("rank", "gram"))).alias("grams"))
    return {row["lang"]: [x["gram"] for x in row["grams"]] for row in profiles.orderBy("lang").collect()}


def identify_language(text: Column, profiles: dict[str, list[int]]) -> Column:
    """Struct of lang (the nearest profile's language) and score.

    The score is 1 for a text whose n-grams all stand where the profile has them and 0
    where it has none of them. A text that is null or has no letter, or any text when
    there are no profiles, is ``und`` with score 0. Equally near profiles: the first by name.
    """
    ready_workers()
    langs = sorted(profiles)
    known = np.array(sorted({gram for grams in profiles.values() for gram in grams}), np.int64)
    places = np.full((len(known) + 1, len(langs)), -1)  # the last row is for unknown n-grams
    for column, lang in enumerate(langs):
        places[np.searchsorted(known, profiles[lang]), column] = np.arange(len(profiles[lang]))

    def nearest(text: str | None) -> tuple[str, float]:
        grams, times = gram_counts(text)
        if not len(grams) or not langs:
            return UNKNOWN, 0.0
        top = grams[np.argsort(-times, kind="stable")[:PROFILE]]
        at = np.searchsorted(known, top)
        there = places[np.where(known[np.minimum(at, len(known) - 1)] == top, at, len(known))]
        away = np.where(there < 0, PROFILE, np.abs(there - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(away.argmin())
        return langs[best], float(1 - away[best] / (PROFILE * len(top)))

    @F.pandas_udf("lang string, score double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(x) for x in texts], columns=["lang", "score"])

    return identified(text)


def lowest_scores(scored: DataFrame) -> dict[str, float]:
    """The score that a text needs to count as written in a language, for every declared language.

    ``scored`` has lang (as declared) and score. A bound is ``TYPICAL_SHARE`` of the median
    over all documents that declare the language, so a minority of wrong declarations hardly
    moves it, and no fixed share of the documents lies below. Scores are rounded to
    thousandths, which keeps the table behind a median short however many documents there are.
    """
    counted = scored.select(F.col("lang").cast("string").alias("lang"), F.round("score", 3).alias("score")).dropna().where("score > 0")
    return {row["lang"]: TYPICAL_SHARE * row["typical"] for row in counted.groupBy("lang").agg(F.median("score").alias("typical")).collect()}
