"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of tables), docs being what its predecessor kept,
and returns the documents that it keeps; the last returns token sequences. Stages accept
nulls in any column, repeated rows, empty tables and extra columns, as the operators do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import contamination
from quarry.llm.language import identify_language, language_profiles, lowest_scores
from quarry.llm.packing import pack_documents
from quarry.llm.quality_rules import fit_quality_rules, judge_quality
from quarry.llm.queries import (
    MAX_BITS,
    SEQUENCE_END,
    SEQUENCE_TOKENS,
    SHARED_WORDS,
    SHINGLE_WORDS,
    tokenizer_file,
)
from quarry.llm.simhash import near_duplicates
from quarry.llm.staging import broadcast_if_small, free_name, numbered, staged
from quarry.session import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that neither the base rules nor the learned quality rules reject."""
    judged, name = judge_quality(docs, fit_quality_rules(docs, read_table(spark, sf_dir, "labels")))
    return judged.where(F.col(name)["kept"]).drop(name)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is one of those that the corpus declares; without declared ones, all.

    The nearest language alone says little, as every text has one: a document must also come
    about as near to it as the documents that declare it.
    """
    profiles = language_profiles(docs)
    if not profiles:
        return docs
    name = free_name(docs, "language")
    language = identify_language(F.col("text"), profiles)
    # The texts are scored twice, as storing them with their scores would take as much room as the corpus.
    lowest = lowest_scores(docs.select("lang", language["score"].alias("score")))
    bounds = F.create_map(*[F.lit(x) for bound in lowest.items() for x in bound])
    score = F.col(name)["score"]
    return docs.withColumn(name, language).where((score > 0) & (score >= bounds[F.col(name)["lang"]])).drop(name)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every near-duplicate component."""
    rows, number = numbered(docs, "deduplicated")
    groups = near_duplicates(rows, SHINGLE_WORDS, MAX_BITS, id_col=number)
    copies = staged(groups.where(F.col(number) != F.col("component_id")).select(number), "near-copies")
    return rows.join(broadcast_if_small(copies), number, "left_anti").drop(number)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    rows, number = numbered(docs, "decontaminated")
    overlap = contamination(rows, read_table(spark, sf_dir, "benchmark"), SHARED_WORDS, number)
    leaked = staged(overlap.where("contaminated").select(number), "contaminated")
    return rows.join(broadcast_if_small(leaked), number, "left_anti").drop(number)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents and their places in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_END, SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_good),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", keep_uncontaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents, each stage's result being stored before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
