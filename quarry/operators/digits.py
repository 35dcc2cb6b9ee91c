"""Digit images from gzip IDX shards: validation, decoding, splits, metrics and scoring.

IDX files (the public format of the classic digit dataset) are gzip-compressed:
images carry a 16-byte big-endian header (2051, n, 28, 28) then n x 784 pixel
bytes; labels an 8-byte header (2049, n) then n label bytes. Gzip cannot be
split, so each file is decoded whole inside one task; the image and label file
of a shard are brought to the same task by a shuffle of the compressed bytes,
and decoded rows leave the task in bounded Arrow batches.
"""

from __future__ import annotations

import gzip
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.tensors import reshape_tensor
from quarry.session import ship_package

IMAGE_SUFFIX = "-images-idx3-ubyte.gz"
LABEL_SUFFIX = "-labels-idx1-ubyte.gz"
IMAGE_MAGIC = 2051
LABEL_MAGIC = 2049
ROWS = COLS = 28
PIXELS = ROWS * COLS
BATCH_ROWS = 2048

VALIDATION_SCHEMA = "path string, kind string, status string, n bigint"
IMAGE_SCHEMA = "shard string, idx bigint, pixels array<float>, label bigint"


def file_kind(path: Column) -> Column:
    """``images`` or ``labels`` from the file name; null for other files."""
    return F.when(path.endswith(IMAGE_SUFFIX), "images").when(path.endswith(LABEL_SUFFIX), "labels")


def shard_of(path: Column) -> Column:
    """The path without its IDX ending, shared by a shard's image and label file."""
    return F.regexp_replace(path, r"-(images-idx3|labels-idx1)-ubyte\.gz$", "")


def inspect_idx(content: bytes | None, kind: str) -> tuple[str, int | None, bytes | None]:
    """(status, n, payload) of one IDX file; payload is the data after the header when ok."""
    try:
        raw = gzip.decompress(content or b"")
    except (OSError, EOFError, zlib.error):
        return "not_gzip", None, None
    header = 16 if kind == "images" else 8
    if len(raw) < header:
        return "bad_header", None, None
    if kind == "images":
        magic, n, rows, cols = struct.unpack(">iiii", raw[:16])
        if magic != IMAGE_MAGIC or rows != ROWS or cols != COLS:
            return "bad_header", None, None
        expected = 16 + PIXELS * n
    else:
        magic, n = struct.unpack(">ii", raw[:8])
        if magic != LABEL_MAGIC:
            return "bad_header", None, None
        expected = 8 + n
    if len(raw) != expected:
        return "bad_length", n, None
    return "ok", n, raw[header:]


def idx_files(files: DataFrame) -> DataFrame:
    """IDX image and label files of a listing, with their kind and shard."""
    return (
        files.withColumn("kind", file_kind(F.col("path")))
        .filter(F.col("kind").isNotNull())
        .withColumn("shard", shard_of(F.col("path")))
    )


def _validate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, kind, content in zip(batch["path"], batch["kind"], batch["content"]):
            status, n, _ = inspect_idx(content, kind)
            out.append((path, kind, status, n))
        yield pd.DataFrame(out, columns=["path", "kind", "status", "n"]).astype({"n": "Int64"})


def validate_files(files: DataFrame) -> DataFrame:
    """One row per IDX file: ``ok``, ``not_gzip``, ``bad_header`` or ``bad_length``, and its n."""
    ship_package(files.sparkSession)
    listed = idx_files(files).select("path", "kind", "content")
    return listed.mapInPandas(_validate_batches, VALIDATION_SCHEMA)


def _decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by shard; pair each shard's two files and emit labelled images."""
    pending: dict[str, dict[str, bytes | None]] = {}
    current = None
    for batch in batches:
        for shard, kind, content in zip(*(batch.column(name).to_pylist() for name in ("shard", "kind", "content"))):
            if shard != current:
                pending.clear()
                current = shard
            pending.setdefault(shard, {})[kind] = content
            files = pending[shard]
            if "images" in files and "labels" in files:
                yield from _decode_pair(shard, files["images"], files["labels"])
                pending.pop(shard)


def _decode_pair(shard: str, image_file: bytes, label_file: bytes) -> Iterator[pa.RecordBatch]:
    img_status, n_img, pixels = inspect_idx(image_file, "images")
    lbl_status, n_lbl, labels = inspect_idx(label_file, "labels")
    if img_status != "ok" or lbl_status != "ok":
        return
    count = min(n_img, n_lbl)
    images = np.frombuffer(pixels, dtype=np.uint8, count=count * PIXELS)
    label_values = np.frombuffer(labels, dtype=np.uint8, count=count).astype(np.int64)
    for start in range(0, count, BATCH_ROWS):
        stop = min(start + BATCH_ROWS, count)
        scaled = ((images[start * PIXELS:stop * PIXELS].astype(np.float64) - 127.5) / 255.0).astype(np.float32)
        offsets = np.arange(stop - start + 1, dtype=np.int32) * PIXELS
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([shard] * (stop - start), pa.string()),
                pa.array(np.arange(start, stop, dtype=np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(scaled)),
                pa.array(label_values[start:stop]),
            ],
            names=["shard", "idx", "pixels", "label"],
        )


def decode_images(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """Labelled images with pixels scaled to [-0.5, 0.5]; invalid files give no rows.

    The listing is hash-partitioned by shard so a shard's two files meet in one
    task; only compressed bytes cross the shuffle. The number of partitions is
    always given, as Spark would otherwise merge the small compressed files into
    one task, which then unzips them all.
    """
    ship_package(files.sparkSession)
    listed = idx_files(files).select("shard", "kind", "content")
    by_shard = listed.repartition(partitions or 4 * files.sparkSession.sparkContext.defaultParallelism, "shard")
    return by_shard.sortWithinPartitions("shard", "kind").mapInArrow(_decode_shards, IMAGE_SCHEMA)


def split_of(shard: Column) -> Column:
    """``train`` or ``test`` from the shard's folder."""
    return F.when(shard.contains("/train/"), "train").when(shard.contains("/test/"), "test")


def ordered_positions(images: DataFrame) -> DataFrame:
    """0-based position of each image in (shard, idx) order, without a global sort.

    Shard sizes (one row per shard) are prefix-summed into offsets; each image's
    position is its shard's offset plus its rank inside the shard.
    """
    sizes = images.groupBy("shard").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "shard",
        (F.sum("_size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    rank = F.row_number().over(Window.partitionBy("shard").orderBy("idx")) - 1
    # One row per shard file: the broadcast side is bounded by the number of files.
    return images.join(F.broadcast(offsets), "shard").withColumn("position", F.col("_offset") + rank).drop(
        "_offset"
    )


def holdout_roles(train_images: DataFrame, holdout: int = 5000) -> DataFrame:
    """The first ``holdout`` images in (shard, idx) order validate, the rest train."""
    placed = ordered_positions(train_images)
    return placed.withColumn(
        "role", F.when(F.col("position") < holdout, "validation").otherwise("train")
    ).drop("position")


def tensor_rows(images: DataFrame) -> DataFrame:
    """Images as 28 x 28 nested arrays, row-major."""
    return images.select("shard", "idx", reshape_tensor(F.col("pixels"), ROWS, COLS).alias("tensor"), "label")


def split_metrics(scored: DataFrame, loss_term: Column, split: str = "split") -> DataFrame:
    """Images, error rate (percent wrong) and mean cross-entropy per split."""
    correct = F.col("prediction") == F.col("label")
    return scored.groupBy(split).agg(
        F.count(F.lit(1)).alias("images"),
        (F.lit(100.0) - F.lit(100.0) * F.count_if(correct) / F.count(F.lit(1))).alias("error_rate"),
        F.avg(loss_term).alias("cross_entropy"),
    )
