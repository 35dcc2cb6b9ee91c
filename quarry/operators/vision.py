"""Tagged-image classification: greymap decoding, tag ids, model registry and scoring.

The tagger is a multinomial logistic regression on the pixels. Its fitted
coefficients are also kept as a small table (one row per model and tag), so
requests routed to different model versions are scored in one pass by a join
and a softmax, instead of one ``transform`` per model.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.tensors import softmax
from quarry.session import ship_package

SIDE = 24
PIXELS = SIDE * SIDE
MAXVAL = 255
# Binary greymap header: magic, width, height and maxval separated by white space,
# then exactly one white-space byte before the raster.
_PGM_HEADER = re.compile(rb"^P5\s+(\d+)\s+(\d+)\s+(\d+)\s")

GREYMAP_SCHEMA = "pixels array<float>, error string"


def decode_greymap(content: bytes | None) -> tuple[np.ndarray | None, str | None]:
    """(pixels scaled to [0, 1], None) for a 24 x 24 P5 greymap of maxval 255, else (None, reason)."""
    if content is None or len(content) == 0:
        return None, "empty"
    match = _PGM_HEADER.match(content)
    if match is None:
        return None, "not_a_greymap"
    width, height, maxval = (int(g) for g in match.groups())
    if (width, height, maxval) != (SIDE, SIDE, MAXVAL):
        return None, "unexpected_shape"
    raster = content[match.end():]
    if len(raster) != PIXELS:
        return None, "bad_length"
    return np.frombuffer(raster, dtype=np.uint8).astype(np.float32) / np.float32(MAXVAL), None


def _greymap_batch(content: pa.Array) -> pa.Array:
    """Pixels and reasons of a batch; all pixels share one buffer, so a batch costs little more than they do."""
    raster = np.empty((len(content), PIXELS), np.float32)
    offsets, errors = np.zeros(len(content) + 1, np.int32), []
    for i, value in enumerate(content):
        pixels, error = decode_greymap(value.as_py())
        start = offsets[i]
        if pixels is not None:
            raster[start // PIXELS] = pixels
        offsets[i + 1] = start + (0 if pixels is None else PIXELS)
        errors.append(error)
    missing = pa.array([error is not None for error in errors], pa.bool_())
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(raster.reshape(-1)[:offsets[-1]]), mask=missing)
    return pa.StructArray.from_arrays([lists, pa.array(errors, pa.string())], names=["pixels", "error"])


def greymap(content: Column) -> Column:
    """Decoded pixels and a reason when undecodable, as ``struct<pixels, error>``."""
    return F.arrow_udf(_greymap_batch, GREYMAP_SCHEMA)(content)


def decode_images(files: DataFrame) -> DataFrame:
    """Add ``pixels`` (null when undecodable) and ``error`` to a listing with content."""
    ship_package(files.sparkSession)
    return files.withColumn("_g", greymap(F.col("content"))).select(
        *[c for c in files.columns if c != "content"], "_g.pixels", "_g.error"
    )


def tag_dictionary(labelled: DataFrame) -> DataFrame:
    """Tag ids 1, 2, ... in code-point order of the tag text, with image counts.

    The window runs over the distinct tags only, one row per class.
    """
    counts = labelled.groupBy("tag").agg(F.count(F.lit(1)).alias("image_count"))
    return counts.select(
        "tag", F.row_number().over(Window.orderBy("tag")).cast("int").alias("tag_id"), "image_count"
    )


def fit_tagger(train: DataFrame, max_iter: int = 100, reg: float = 1e-3) -> LogisticRegressionModel:
    """Multinomial logistic regression on the pixels; classes are ``tag_id - 1``."""
    rows = train.select(array_to_vector(F.col("pixels")).alias("features"),
                        (F.col("tag_id") - 1).cast("double").alias("label"))
    lr = LogisticRegression(family="multinomial", maxIter=max_iter, regParam=reg, elasticNetParam=0.0,
                            standardization=False)
    return lr.fit(rows)


#: Far below any real intercept, so that the softmax gives zero.
UNSEEN_INTERCEPT = -1e6


def model_table(model: LogisticRegressionModel, tags: DataFrame) -> DataFrame:
    """A fitted tagger as rows ``(tag_id, tag_name, intercept, coefficients)``, one for each tag.

    A tag that had no readable picture, which the model may not know, gets a probability of zero.
    """
    spark = tags.sparkSession
    matrix = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    rows = [(int(k + 1), float(intercepts[k]), [float(x) for x in matrix[k]]) for k in range(matrix.shape[0])]
    coefs = spark.createDataFrame(rows, "tag_id int, intercept double, coefficients array<double>")
    unseen = F.array_repeat(F.lit(0.0), matrix.shape[1])
    return tags.select("tag_id", F.col("tag").alias("tag_name")).join(coefs, "tag_id", "left").select(
        "tag_id", "tag_name", F.coalesce("intercept", F.lit(UNSEEN_INTERCEPT)).alias("intercept"),
        F.coalesce("coefficients", unseen).alias("coefficients"),
    )


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)


def tag_probabilities(images: DataFrame, models: DataFrame, key: str = "iteration_id") -> DataFrame:
    """Score each image with its model version: a sorted (tag_name, probability) list.

    ``images`` holds ``key`` and ``pixels``; ``models`` one row per (``key``, tag)
    with intercept and coefficients. The model rows are gathered per version
    (a version has one row per class) and joined to the images on ``key``. As a
    version is one row, adaptive execution can split the images of a busy one, or
    those without a version, over many tasks.
    """
    per_model = models.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("tag_id", "tag_name", "intercept", "coefficients"))).alias("classes")
    )
    joined = images.join(per_model, key, "left")
    logits = F.transform(F.col("classes"), lambda c: c["intercept"] + _dot(c["coefficients"], F.col("pixels")))
    probs = softmax(F.col("_logits"))
    scored = joined.withColumn("_logits", logits).withColumn(
        "_pairs",
        F.zip_with(F.col("classes"), probs, lambda c, p: F.struct(c["tag_name"].alias("tag_name"),
                                                                   p.alias("probability"))),
    )
    ordered = F.array_sort(
        F.col("_pairs"),
        lambda a, b: F.when(a["probability"] > b["probability"], -1)
        .when(a["probability"] < b["probability"], 1)
        .when(a["tag_name"] < b["tag_name"], -1)
        .when(a["tag_name"] > b["tag_name"], 1)
        .otherwise(0),
    )
    return scored.withColumn("predictions", ordered).drop("_logits", "_pairs", "classes")


def format_score(tag: Column, probability: Column) -> Column:
    """``tag: 12.34%``: the probability as a percentage with two decimals."""
    return F.format_string("%s: %.2f%%", tag, probability * F.lit(100.0))


def first_result(array: Column) -> Column:
    """First element of an array, null when the array is empty or null."""
    return F.get(array, 0)


def train_predictions(model: LogisticRegressionModel, rows: DataFrame, tags: DataFrame) -> DataFrame:
    """Each training image's predicted tag and that tag's probability."""
    scored = model.transform(rows.withColumn("features", array_to_vector(F.col("pixels"))))
    scored = scored.withColumn("_p", vector_to_array(F.col("probability")))
    names = tags.select((F.col("tag_id") - 1).cast("double").alias("prediction"), F.col("tag").alias("predicted_tag"))
    return scored.join(F.broadcast(names), "prediction", "left").select(
        "path", "tag", "predicted_tag", F.get(F.col("_p"), F.col("prediction").cast("int")).alias("probability")
    )


def held_out_predictions(rows: DataFrame, tags: DataFrame, folds: int = 3) -> DataFrame:
    """Each picture's tag as predicted by a tagger that never saw the picture: path, tag, predicted_tag.

    Files with equal pixels share a fold, whatever their tags. Where no other picture is
    left to train on, the first tag is predicted.
    """
    fold = F.pmod(F.xxhash64("pixels"), F.lit(folds))
    first = tags.where("tag_id = 1").select(F.col("tag").alias("predicted_tag"))
    found = []
    for number in range(folds):
        others, own = rows.where(fold != number), rows.where(fold == number)
        if others.isEmpty():
            found.append(own.select("path", "tag").join(F.broadcast(first)))  # one row
        else:
            found.append(train_predictions(fit_tagger(others), own, tags).drop("probability"))
    return reduce(DataFrame.unionByName, found)


def tag_report(confusion: DataFrame) -> DataFrame:
    """Precision and recall per tag from file counts per true and predicted tag (tag, predicted_tag, files)."""
    both = confusion.select(F.explode(F.array(
        F.struct("tag", F.col("files").alias("images"), F.lit(0).cast("long").alias("predicted"), F.lit(0).cast("long").alias("correct")),
        F.struct(F.col("predicted_tag").alias("tag"), F.lit(0).cast("long").alias("images"), F.col("files").alias("predicted"),
                 F.when(F.col("tag") == F.col("predicted_tag"), F.col("files")).otherwise(0).alias("correct")),
    )).alias("side")).select("side.*")
    counts = both.groupBy("tag").agg(*(F.sum(c).alias(c) for c in ("images", "predicted", "correct")))
    return counts.where("images > 0 or predicted > 0").select(
        "*", F.try_divide("correct", "predicted").alias("precision"), F.try_divide("correct", "images").alias("recall")
    )


def resolve_projects(requests: DataFrame, projects: DataFrame) -> DataFrame:
    """Each request's project: exact name, earliest created, lowest id on ties; null when none."""
    first = projects.groupBy("project_name").agg(
        F.min(F.struct("created_at", "project_id")).getField("project_id").alias("project_id")
    )
    return requests.join(first, "project_name", "left")


def default_versions(projects: DataFrame, iterations: DataFrame) -> DataFrame:
    """Per project, the completed iteration promoted last (highest id on a tie), or nulls."""
    served = iterations.filter((F.col("status") == "Completed") & F.col("promoted_at").isNotNull())
    latest = served.groupBy("project_id").agg(F.max(F.struct("promoted_at", "iteration_id")).alias("_last"))
    return projects.join(latest, "project_id", "left").select(
        "project_id", "project_name", F.col("_last.iteration_id").alias("iteration_id"),
        F.col("_last.promoted_at").alias("promoted_at"),
    )


def unresolved_requests(requests: DataFrame, projects: DataFrame) -> DataFrame:
    """Requests naming no existing project (exact match), for reporting misses."""
    return requests.join(projects.select("project_name").distinct(), "project_name", "left_anti")
