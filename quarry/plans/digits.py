"""Digit classifier jobs over a folder holding the ``digit_files`` listing.

``digit_files`` is a file listing with content (``path, modificationTime,
length, content``), as Spark's ``binaryFile`` source gives it, of gzip IDX
shards under ``.../train/`` and ``.../test/``.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.tensors import probability_loss_term
from quarry.operators.digits import (
    decode_images,
    holdout_roles,
    split_metrics,
    split_of,
    tensor_rows,
    validate_files,
)
from quarry.operators.neural import (
    batch_predict,
    fit_neural_classifier,
    perceptron_forward,
    probabilities,
)
from quarry.session import checkpoint_root, content_key, load_saved, read_table, work_dir

log = logging.getLogger(__name__)

# Bumped whenever the fitted model changes, so saved models of older code are not reused.
MODEL_VERSION = 1

FILES = "digit_files"
HOLDOUT = 5000
FULL_TRAINING_SET = 60000


def digit_file_validation(spark: SparkSession, root: str) -> DataFrame:
    """Usable or not, and why, for every IDX shard file."""
    return validate_files(read_table(spark, root, FILES))


def ingest(spark: SparkSession, files: DataFrame, out: str) -> DataFrame:
    """Validate, quarantine bad files, decode the rest and write the image table."""
    checks = validate_files(files)
    checks.filter(F.col("status") != "ok").select("path", F.col("status").alias("reason")).write.mode(
        "overwrite"
    ).parquet(f"{out}/quarantine")
    decode_images(files).write.mode("overwrite").parquet(f"{out}/images")
    return spark.read.parquet(f"{out}/images")


def digit_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Labelled images with scaled pixels from every valid image and label shard pair."""
    return ingest(spark, read_table(spark, root, FILES), work_dir(spark, "digit_ingest"))


def _images(spark: SparkSession, root: str) -> DataFrame:
    return decode_images(read_table(spark, root, FILES))


def stored_images(spark: SparkSession, root: str) -> DataFrame:
    """The images as a table in a fresh work folder, for jobs that pass over them many times."""
    out = f"{work_dir(spark, 'digit_images')}/images"
    _images(spark, root).write.parquet(out)
    return spark.read.parquet(out)


def digit_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """First 5,000 training images in shard order validate; the rest train."""
    train = _images(spark, root).filter(split_of(F.col("shard")) == "train")
    return holdout_roles(train, HOLDOUT).select("shard", "idx", "role")


def digit_tensor_export(spark: SparkSession, root: str) -> DataFrame:
    """28 x 28 tensors with labels, written as a table for other frameworks."""
    out = f"{work_dir(spark, 'digit_tensors')}/tensors"
    tensor_rows(_images(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def training_roles(images: DataFrame) -> DataFrame:
    """Labelled 0-9 images with a role: train, validation (from train shards) or test."""
    labelled = images.filter(F.col("label").between(0, 9)).withColumn("split", split_of(F.col("shard")))
    train = labelled.filter(F.col("split") == "train")
    n_train = train.count()
    holdout = HOLDOUT if n_train >= FULL_TRAINING_SET else n_train // 12
    roles = holdout_roles(train, holdout).withColumn("split", F.col("role")).drop("role")
    return roles.unionByName(labelled.filter(F.col("split") == "test"))


def _model_dir(spark: SparkSession, root: str) -> str:
    """Where the network for these files is saved: named after their content."""
    return f"{checkpoint_root(spark)}/digit-model-v{MODEL_VERSION}-{content_key(read_table(spark, root, FILES))}"


def trained_classifier(
    spark: SparkSession, root: str, images: DataFrame, retrain: bool = False
) -> tuple[MultilayerPerceptronClassificationModel, DataFrame, dict]:
    """The digit network for these files and their images, with its rows and history.

    Saved ones are used unless ``retrain`` is set.
    """
    rows = training_roles(images)
    path = _model_dir(spark, root)
    model = None if retrain else load_saved(spark, MultilayerPerceptronClassificationModel.load, f"{path}/model")
    history = load_saved(spark, lambda p: spark.read.json(p).first().asDict(), f"{path}/history")
    if model is not None and history is not None:
        return model, rows, history
    run = fit_neural_classifier(rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "validation"))
    run.model.write().overwrite().save(f"{path}/model")
    history = {"losses": run.losses, "validation_errors": run.validation_errors}
    spark.createDataFrame([history], "losses array<double>, validation_errors array<double>").coalesce(1).write.mode(
        "overwrite"
    ).json(f"{path}/history")
    return run.model, rows, history


def digit_classifier_training(spark: SparkSession, root: str) -> DataFrame:
    """Train the network and report images, error rate and cross-entropy per split."""
    model, rows, history = trained_classifier(spark, root, stored_images(spark, root), retrain=True)
    log.info("loss per iteration: %s", history["losses"])
    scored = probabilities(model, rows)
    return split_metrics(scored, probability_loss_term(F.col("probabilities"), F.col("label")))


def _forward_factory(model: MultilayerPerceptronClassificationModel):
    weights = model.weights.toArray()
    layers = list(model.getLayers())

    def make():
        return perceptron_forward(weights, layers)

    return make


def digit_batch_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Class probabilities and predicted digit for every test image, scored in batches."""
    images = stored_images(spark, root)
    model, _, _ = trained_classifier(spark, root, images)
    test = images.filter(split_of(F.col("shard")) == "test")
    scored = batch_predict(test, _forward_factory(model), batch_size=64)
    return scored.select(
        "shard", "idx", "probabilities",
        (F.array_position(F.col("probabilities"), F.array_max(F.col("probabilities"))) - 1).cast("bigint").alias(
            "prediction"
        ),
    )


def digit_model_resume(spark: SparkSession, root: str) -> DataFrame:
    """Save, reload and resume the network; compare predictions before and after each step."""
    images = stored_images(spark, root)
    model, rows, history = trained_classifier(spark, root, images)
    saved = f"{work_dir(spark, 'digit_resume')}/model"
    model.write().overwrite().save(saved)
    reloaded = MultilayerPerceptronClassificationModel.load(saved)
    resumed = fit_neural_classifier(
        rows.filter(F.col("split") == "train"), None, rounds=1, iterations_per_round=10,
        initial_weights=reloaded.weights,
    )
    log.info("last saved loss %s, first resumed loss %s", history["losses"][-1], resumed.losses[0])
    test = images.filter(split_of(F.col("shard")) == "test").select("shard", "idx", "pixels", "label")

    def predicted(m, name):
        return probabilities(m, test).select("shard", "idx", F.col("prediction").cast("int").alias(name))

    return (
        predicted(model, "before")
        .join(predicted(reloaded, "after_reload"), ["shard", "idx"])
        .join(predicted(resumed.model, "after_resume"), ["shard", "idx"])
    )
