"""Quality by importance resampling: documents drawn to resemble a target set.

Two generative models over hashed words and word pairs, one of the target documents and
one of all, give each document the log of its importance weight. Gumbel noise added to
these logs and a cut at the top k draw k documents without replacement, each with
probability in proportion to its weight.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.labelled import labelled_sample
from quarry.llm.positions import running_sums
from quarry.llm.staging import ready_workers, staged

BUCKETS = 10_000
#: Target documents that the target model is fitted on at most.
TARGET_ROWS = 50_000


def gram_buckets(text: str | None) -> np.ndarray:
    """Bucket numbers of a text's words and word pairs, in lower case; none for null."""
    words = (text or "").lower().encode(errors="replace").split()
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    pairs = (hashes[:-1] * np.uint64(0x9E3779B1) + hashes[1:]) >> np.uint64(7)
    return np.concatenate([hashes, pairs]) % np.uint64(BUCKETS)


def bucket_shares(texts: DataFrame) -> np.ndarray:
    """How the n-grams of all texts fall into the buckets; each bucket gets one more, so none is empty."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(gram_buckets(text).astype(np.int64), minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "times": total})

    sums = texts.select("text").mapInPandas(counted, "bucket int, times long").groupBy("bucket").agg(F.sum("times").alias("times"))
    counts = np.ones(BUCKETS)
    for bucket, times in sums.collect():  # one row per bucket
        counts[bucket] += times
    return counts / counts.sum()


def importance_sample(
    documents: DataFrame, labels: DataFrame, label: str = "quality", share: float | None = None,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Draw documents that resemble those labelled 1.

    Returns one row per document: ``id_col``, log_weight, key (the weight with Gumbel
    noise) and kept, true for the k documents with the highest keys. k is ``share`` of all
    documents, by default the share of 1 among the labels. The noise hangs on the id and
    the weight alone, so a run can be repeated; ties go by id. Null and empty texts have
    weight 1 (log 0). Without labels the two models agree, and everything is kept.
    """
    ready_workers(documents.sparkSession)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    target = labelled_sample(documents, labels.where(F.col(label) == 1), label, TARGET_ROWS, id_col, text_col)
    known = labels.agg(F.avg(F.col(label))).first()[0]
    share = share if share is not None else 1.0 if known is None else float(known)
    raw = bucket_shares(texts)
    ratio = np.log(bucket_shares(target)) - np.log(raw) if known else np.zeros(BUCKETS)

    @F.pandas_udf("double")
    def log_weight(values: pd.Series) -> pd.Series:
        return pd.Series([float(ratio[gram_buckets(x).astype(np.int64)].sum()) for x in values], dtype="float64")

    noise = (F.pmod(F.xxhash64("id", "log_weight"), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    scored = staged(texts.select("id", log_weight("text").alias("log_weight")), "importance")
    scored = scored.withColumn("key", F.col("log_weight") - F.log(-F.log(noise)))
    placed = running_sums(scored, [F.desc("key"), F.col("id")], {"documents": F.lit(1)}, "importance-order")
    kept = F.col("before_documents") < F.round(F.col("total_documents") * share)
    return placed.select(F.col("id").alias(id_col), "log_weight", "key", kept.alias("kept"))
