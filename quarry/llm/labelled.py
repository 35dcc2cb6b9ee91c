"""Bounded samples of labelled documents, to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(text, label) of up to ``rows`` labelled documents, chosen by a hash of their id.

    Null labels don't count. An id with several labels takes the largest; documents that
    share an id share its label.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("labelled_id")).agg(F.max(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(rows)
    texts = documents.select(F.col(id_col).alias("labelled_id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "labelled_id").select("text", "label")  # bounded by rows
