"""Ready-made corpus jobs with production settings, each a function of a session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import contamination
from quarry.llm.language import identify_language, language_profiles
from quarry.llm.packing import pack_documents
from quarry.llm.quality_rules import fit_quality_rules, judge_quality
from quarry.llm.resampling import importance_sample
from quarry.llm.sharding import balanced_shards
from quarry.llm.simhash import near_duplicates
from quarry.llm.token_counts import token_count
from quarry.llm.token_files import read_token_files, write_token_files
from quarry.llm.url_filter import judge_urls
from quarry.llm.warc import read_archives, write_archives
from quarry.session import read_table, work_dir

#: Words in a shingle and most differing bits of near-duplicate fingerprints.
SHINGLE_WORDS, MAX_BITS = 4, 4
#: Words that a document must share with a benchmark item in a row.
SHARED_WORDS = 10
SEQUENCE_TOKENS, SEQUENCE_END, FILE_END = 4096, 1, 2
SHARDS = 16
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, root, "documents"), SHINGLE_WORDS, MAX_BITS)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and quality verdict of every document, by base rules and a learned decision list."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    judged, name = judge_quality(documents, fit_quality_rules(documents, read_table(spark, root, "labels")))
    return judged.select("doc_id", f"{name}.*")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items each document repeats, and how many of its words that covers."""
    items = read_table(spark, root, "benchmark")
    found = contamination(read_table(spark, root, "documents"), items, SHARED_WORDS, "doc_id")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count, place and checksum of every document, read back from the token files."""
    folder = work_dir(spark, "token-files")
    index = write_token_files(read_table(spark, root, "documents"), folder, tokenizer_file("byte_bpe_50k.json"), FILE_END)
    return read_token_files(index).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096."""
    return pack_documents(
        read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), SEQUENCE_END, SEQUENCE_TOKENS,
        keep_ids=False, keep_words=True,
    ).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's URL."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by a checksum of the id, is held out of the profiles."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = language_profiles(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's archive record, read back from the archives."""
    archives = write_archives(read_table(spark, root, "pages"), work_dir(spark, "archives"))
    found = read_archives(archives, keep_payload=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Importance of every document and whether it is drawn into the training set."""
    return importance_sample(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32")
    )
    return balanced_shards(rows, F.col("size"), [F.col("doc_id")], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training sequence."""
    tokens = token_count(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = read_table(spark, root, "documents").select("doc_id", size.alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)
