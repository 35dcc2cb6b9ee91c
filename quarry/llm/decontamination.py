"""Benchmark passages in training documents, found through a positional inverted index.

The index holds a posting (document, position) for every document word that any test
phrase uses; no other word can be part of a match. A phrase is looked up by its rarest
words. Each posting, less its word's place in the phrase, is a possible start; starts on
which the rarest two lists agree are few, and the postings of all other words must then
hold the places that follow.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.staging import broadcast_if_small, staged

#: Rarest words of a phrase whose posting lists are intersected first.
LEADING = 2


def words_of(text: Column) -> Column:
    """Words: runs of digits, ASCII letters (lower-cased) and all non-ASCII characters."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def item_phrases(items: DataFrame, width: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Every run of ``width`` words of every item, as (item_id, phrase); a shorter item is one phrase."""
    words = items.select(F.col(id_col).cast("string").alias("item_id"), words_of(F.col(text_col)).alias("words"))
    length = F.least(F.size("words"), F.lit(width))
    runs = F.transform(
        F.sequence(F.lit(1), F.size("words") - length + 1), lambda i: F.array_join(F.slice("words", i, length), " ")
    )
    return words.where(F.size("words") > 0).select("item_id", F.explode(runs).alias("phrase")).distinct()


def phrase_terms(phrases: DataFrame) -> DataFrame:
    """(phrase, place, term) for each word of each distinct phrase; phrase is a number that ``phrases`` may give as ``number``."""
    name = "number" if "number" in phrases.columns else "phrase"
    places = F.posexplode(F.split("phrase", " ")).alias("place", "term")
    return phrases.select(name, "phrase").distinct().select(F.col(name).alias("phrase"), places)


def index_words(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (doc, position, term) of the documents' words that occur among ``terms``, stored.

    ``documents`` has doc (a unique number) and words (an array).
    """
    vocabulary = broadcast_if_small(staged(terms.select("term").distinct(), "index-terms"))
    tokens = documents.select("doc", F.posexplode("words").alias("position", "term"))
    return staged(tokens.join(vocabulary, "term").select("term", "doc", "position"), "index-postings")


def rarest_terms(postings: DataFrame, terms: DataFrame, count: int) -> DataFrame:
    """The ``count`` rarest words of each phrase whose words all occur, as (phrase, place, term, length)."""
    lengths = postings.groupBy("term").agg(F.count("*").alias("postings"))
    phrase = Window.partitionBy("phrase")
    return (
        terms.join(lengths, "term", "left")
        .withColumn("length", F.count("*").over(phrase))
        .withColumn("known", F.count("postings").over(phrase))
        .withColumn("rank", F.row_number().over(phrase.orderBy("postings", "place")))
        .where((F.col("known") == F.col("length")) & (F.col("rank") <= count))
        .select("phrase", "place", "term", "length")
    )


def phrase_matches(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Every exact occurrence of every phrase, as (doc, start, phrase, length).

    ``terms`` has the phrases' words as phrase_terms returns them.
    """
    terms = staged(terms, "phrase-terms")
    leading = broadcast_if_small(staged(rarest_terms(postings, terms, LEADING), "leading-terms"))
    starts = staged(
        postings.join(leading, "term")
        .where(F.col("position") >= F.col("place"))
        .groupBy("doc", (F.col("position") - F.col("place")).alias("start"), "phrase", "length")
        .agg(F.count("*").alias("agreeing"))
        .where(F.col("agreeing") == F.least("length", F.lit(LEADING)))
        .drop("agreeing"),
        "phrase-starts",
    )
    touched = broadcast_if_small(staged(starts.select("doc").distinct(), "phrase-docs"))
    expected = starts.join(broadcast_if_small(terms), "phrase").withColumn("position", F.col("start") + F.col("place"))
    return (
        postings.join(touched, "doc", "left_semi")
        .join(expected, ["doc", "position", "term"])
        .groupBy("doc", "start", "phrase", "length")
        .agg(F.count("*").alias("found"))
        .where(F.col("found") == F.col("length"))
        .drop("found")
    )


def proximity_matches(postings: DataFrame, terms: DataFrame, span: int) -> DataFrame:
    """Stretches of ``span`` words that hold all of a phrase's words in any order, as (doc, start, phrase).

    Stretches are sought around each posting of the phrase's rarest word.
    """
    terms = staged(terms, "near-terms")
    anchors = rarest_terms(postings, terms, 1).select("phrase", "term")
    around = F.sequence(F.greatest(F.col("position") - span + 1, F.lit(0)), F.col("position"))
    starts = postings.join(anchors, "term").select("doc", "phrase", F.explode(around).alias("start")).distinct()
    wanted = terms.select("phrase", "term").distinct()
    kinds = wanted.groupBy("phrase").agg(F.count("*").alias("kinds"))
    inside = (F.col("position") >= F.col("start")) & (F.col("position") < F.col("start") + span)
    return (
        starts.join(wanted, "phrase")
        .join(postings, ["doc", "term"])
        .where(inside)
        .groupBy("doc", "start", "phrase")
        .agg(F.count_distinct("term").alias("found"))
        .join(kinds, "phrase")
        .where("found = kinds")
        .select("doc", "start", "phrase")
    )


def contamination(documents: DataFrame, items: DataFrame, width: int, id_col: str, text_col: str = "text") -> DataFrame:
    """For each document: which items share a run of ``width`` words with it, and how many words that covers.

    Returns one row per row of ``documents``, also for repeated or null ids: ``id_col``,
    n_words, n_hit (words inside any occurrence), items (their ids as strings, sorted)
    and contaminated. A null or empty text has no words; items without words match
    nothing; an item without an id marks words but isn't listed. Other columns of
    ``documents`` aren't read.
    """
    words = documents.select(F.col(id_col).alias("own_id"), words_of(F.col(text_col)).alias("words"))
    words = staged(
        words.select("own_id", "words", F.size("words").cast("long").alias("n_words"), F.monotonically_increasing_id().alias("doc")),
        "document-words",
    )
    phrases = staged(item_phrases(items, width), "item-phrases")
    numbers = staged(phrases.select("phrase").distinct().withColumn("number", F.monotonically_increasing_id()), "phrase-numbers")
    terms = phrase_terms(numbers)
    matches = staged(phrase_matches(index_words(words, terms), terms), "phrase-matches")
    covered = matches.select("doc", F.explode(F.sequence("start", F.col("start") + F.col("length").cast("int") - 1)).alias("position"))
    hits = covered.distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    items_of = staged(phrases.join(numbers, "phrase").select(F.col("number").alias("phrase"), "item_id"), "phrase-items")
    found = matches.select("doc", "phrase").distinct().join(broadcast_if_small(items_of), "phrase").select("doc", "item_id").distinct()
    listed = found.groupBy("doc").agg(F.array_sort(F.collect_list("item_id")).alias("items"))
    return (
        words.select("doc", "own_id", "n_words")
        .join(hits.join(listed, "doc"), "doc", "left")
        .select(
            F.col("own_id").alias(id_col),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )
