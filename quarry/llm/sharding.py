"""Contiguous shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.positions import running_sums
from quarry.llm.staging import free_name


def balanced_shards(rows: DataFrame, size: Column, order: list[Column], shards: int) -> DataFrame:
    """Cut ``rows``, taken in ``order``, into ``shards`` runs of nearly equal total size.

    Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's place in its shard,
    gapless from 0). A row belongs to the shard that holds the middle of its bytes,
    so no shard is off its target by more than its two outermost rows. ``size`` must
    be positive and not null. Nulls in the order come first; equal rows keep the
    order in which they were read; an empty table gives an empty result; a row
    larger than a whole shard leaves the shards beneath it empty. Every other column
    is kept, but for one named like an added column, which is replaced.
    """
    rows = rows.drop("shard", "slot")
    volume, count = "bytes", "rows"
    while any(name.lower().endswith((f"_{volume}", f"_{count}")) for name in rows.columns):  # running sums end so
        volume, count = f"{volume}_", f"{count}_"
    placed = running_sums(rows, order, {volume: size, count: F.lit(1)}, "shards")
    middle = F.col(f"before_{volume}") * 2 + size.cast("long")
    shard = F.call_function("div", middle * shards, F.col(f"total_{volume}") * 2).cast("int")
    placed = placed.withColumn("shard", F.least(shard, F.lit(shards - 1)))
    first_row = free_name(placed, "first_row")
    first = placed.groupBy("shard").agg(F.min(f"before_{count}").alias(first_row))
    return (
        placed.join(F.broadcast(first), "shard")  # one row per shard
        .withColumn("slot", F.col(f"before_{count}") - F.col(first_row))
        .select(*(F.col(f"`{name}`") for name in rows.columns), "shard", "slot")
    )
