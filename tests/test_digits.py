"""IDX decoding, splits, tensor maths, batch scoring and the perceptron self-test."""

from __future__ import annotations

import datetime as dt
import gzip
import math
import struct

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import functions as F

from quarry.functions.tensors import argmax, cross_entropy_term, flatten_tensor, normalize_pixels, softmax
from quarry.operators.digits import decode_images, holdout_roles, tensor_rows, validate_files
from quarry.operators.neural import batch_predict, fit_neural_classifier, perceptron_forward, probabilities

# Python workers cannot import this test module; send its functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING = "path string, modificationTime timestamp, length bigint, content binary"


def idx_images(pixels: np.ndarray, magic: int = 2051) -> bytes:
    n = pixels.shape[0]
    return gzip.compress(struct.pack(">iiii", magic, n, 28, 28) + pixels.astype(np.uint8).tobytes())


def idx_labels(labels, magic: int = 2049) -> bytes:
    return gzip.compress(struct.pack(">ii", magic, len(labels)) + bytes(labels))


def listing(spark, files: dict[str, bytes]):
    now = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(p, now, len(c), c) for p, c in files.items()], LISTING)


def test_validation_and_decoding(spark):
    rng = np.random.default_rng(0)
    pix = rng.integers(0, 256, (5, 784))
    good = idx_images(pix)
    # Made-up shards, some deliberately truncated or mislabelled.
    files = {
        "file:/d/train/a-images-idx3-ubyte.gz": good,
        "file:/d/train/a-labels-idx1-ubyte.gz": idx_labels([1, 2, 3, 255]),
        "file:/d/train/b-images-idx3-ubyte.gz": good[: len(good) // 2],
        "file:/d/train/b-labels-idx1-ubyte.gz": idx_labels([1]),
        "file:/d/test/c-images-idx3-ubyte.gz": idx_images(pix, magic=2049),
        "file:/d/test/c-labels-idx1-ubyte.gz": gzip.compress(struct.pack(">ii", 2049, 3) + b"\x01"),
        "file:/d/test/NOTES.txt": b"not a shard",
    }
    df = listing(spark, files)
    status = {r["path"].split("/")[-1]: (r["status"], r["n"]) for r in validate_files(df).collect()}
    assert status == {
        "a-images-idx3-ubyte.gz": ("ok", 5), "a-labels-idx1-ubyte.gz": ("ok", 4),
        "b-images-idx3-ubyte.gz": ("not_gzip", None), "b-labels-idx1-ubyte.gz": ("ok", 1),
        "c-images-idx3-ubyte.gz": ("bad_header", None), "c-labels-idx1-ubyte.gz": ("bad_length", 3),
    }
    images = decode_images(df).orderBy("idx").collect()
    assert [r["idx"] for r in images] == [0, 1, 2, 3]
    assert [r["label"] for r in images] == [1, 2, 3, 255]
    first = np.array(images[0]["pixels"], dtype=np.float32)
    assert np.allclose(first, ((pix[0] - 127.5) / 255).astype(np.float32))


def test_small_shards_are_not_unzipped_in_one_task(spark):
    pix = np.zeros((3, 784))
    files = {f"file:/d/train/{i}-{kind}-ubyte.gz": content for i in range(12)
             for kind, content in (("images-idx3", idx_images(pix)), ("labels-idx1", idx_labels([1, 2, 3])))}
    images = decode_images(listing(spark, files)).select("shard", F.spark_partition_id().alias("task")).collect()
    assert len(images) == 36 and len({r["task"] for r in images}) > 3


def test_pixel_and_score_functions(spark):
    df = spark.createDataFrame([([0, 127, 255], [1.0, 3.0, 3.0], [1000.0, 1000.0])], "p array<int>, s array<double>, l array<double>")
    row = df.select(
        normalize_pixels(F.col("p")).alias("n"), argmax(F.col("s")).alias("a"), softmax(F.col("l")).alias("sm"),
        cross_entropy_term(F.col("l"), F.lit(0)).alias("ce"),
    ).first()
    assert [round(x, 6) for x in row["n"]] == [-0.5, -0.001961, 0.5]
    assert row["a"] == 1
    assert row["sm"] == [0.5, 0.5]
    assert math.isclose(row["ce"], math.log(2), rel_tol=1e-12)


def test_holdout_and_tensors(spark):
    rows = [(f"file:/d/train/s{s}", i, [float(j) for j in range(784)], 0) for s in (1, 0) for i in range(4)]
    df = spark.createDataFrame(rows, "shard string, idx bigint, pixels array<float>, label bigint")
    roles = {(r["shard"][-2:], r["idx"]): r["role"] for r in holdout_roles(df, 5).collect()}
    assert [roles[("s0", i)] for i in range(4)] == ["validation"] * 4
    assert [roles[("s1", i)] for i in range(4)] == ["validation", "train", "train", "train"]
    t = tensor_rows(df).first()["tensor"]
    assert len(t) == 28 and all(len(r) == 28 for r in t) and t[2][3] == 59.0
    back = tensor_rows(df).select(flatten_tensor(F.col("tensor")).alias("f")).first()["f"]
    assert back == [float(j) for j in range(784)]


def self_test_rows(spark, n, offset=0):
    # The classic self-test fixture: label = idx % 2 and every pixel is label - 0.5.
    rows = [(f"s{offset}", i, [float(i % 2) - 0.5] * 784, i % 2) for i in range(n)]
    return spark.createDataFrame(rows, "shard string, idx bigint, pixels array<float>, label bigint")


def test_perceptron_self_test_and_numpy_forward(spark, scratch):
    train = self_test_rows(spark, 256)
    test = self_test_rows(spark, 64, 1)
    run = fit_neural_classifier(train, test, hidden=(16,), rounds=2, iterations_per_round=5)
    assert run.validation_errors[-1] == 0.0
    assert len(run.losses) >= 2
    scored = probabilities(run.model, test)
    assert scored.filter(F.col("prediction") != F.col("label")).count() == 0
    path = f"{scratch}/model"
    run.model.write().overwrite().save(path)
    from pyspark.ml.classification import MultilayerPerceptronClassificationModel

    again = probabilities(MultilayerPerceptronClassificationModel.load(path), test)
    assert sorted(map(str, scored.select("idx", "prediction").collect())) == sorted(
        map(str, again.select("idx", "prediction").collect()))
    weights, layers = run.model.weights.toArray(), list(run.model.getLayers())
    forward = perceptron_forward(weights, layers)
    mllib = np.array([r["probabilities"] for r in scored.orderBy("idx").collect()])
    mine = forward(np.array([r["pixels"] for r in test.orderBy("idx").collect()], dtype=np.float32))
    assert np.allclose(mllib, mine, atol=1e-9)


def _identity_model():
    def predict(x):
        out = np.zeros((x.shape[0], 10))
        out[:, 0] = x[:, 0]
        out[:, 1] = 1.0
        return out
    return predict


def test_batch_predict_any_row_count(spark):
    for n in (0, 1, 63, 64, 65):
        df = self_test_rows(spark, n)
        out = batch_predict(df, _identity_model, batch_size=64)
        rows = out.collect()
        assert len(rows) == n
        for r in rows:
            assert r["probabilities"][1] == 1.0 and len(r["probabilities"]) == 10


def test_a_probability_of_zero_is_a_large_loss(spark):
    from quarry.functions.tensors import probability_loss_term

    loss = spark.range(1).select(probability_loss_term(F.array(F.lit(0.0), F.lit(1.0)), F.lit(0))).first()[0]
    assert loss > 700


def test_training_rows_are_spread_over_all_cores(spark):
    from quarry.operators.neural import evenly_spread

    sizes = evenly_spread(spark.range(1000).coalesce(1)).rdd.glom().map(len).collect()
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) - min(sizes) <= len(sizes)
