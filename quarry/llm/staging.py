"""Durable intermediate tables, row numbers and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpoint_root, ship_package

#: A side of a join is broadcast only after it was counted and found no longer than this.
BROADCAST_ROWS = 1_000_000
BATCH_LIMIT, SPARK_DEFAULT = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b"


def ready_workers(spark: SparkSession | None = None) -> None:
    """Make this package known to Python workers, and send them few megabytes of texts at once.

    Without a session, the active one is meant.
    A batch is held several times over, in Spark and in Python, by every running task,
    and Spark's sending threads keep buffers of its size. A session that has a batch limit of
    its own keeps it.
    """
    spark = spark or SparkSession.active()
    ship_package(spark)
    if spark.conf.get(BATCH_LIMIT) == SPARK_DEFAULT:
        spark.conf.set(BATCH_LIMIT, "4m")


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet in the shared checkpoint folder and read back.

    Later steps start from these files, so a lost executor never repeats the work
    before them, and columns that a later step doesn't use are never read. Zstandard takes less
    room than the default codec, whose buffers outside the heap grow to the largest page of texts and stay.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """A column name that starts with ``base`` and that ``df`` doesn't use."""
    taken = {name.lower() for name in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def numbered(df: DataFrame, job: str) -> tuple[DataFrame, str]:
    """``df`` with a unique, lasting row number, and that column's name.

    Ids in the data may be null or repeated; these numbers are neither.
    """
    name = free_name(df, "row_number")
    return staged(df.withColumn(name, F.monotonically_increasing_id()), job), name


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast of narrow rows when there are few; otherwise leave the join to Spark."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
