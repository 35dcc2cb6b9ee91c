"""A neural digit classifier on MLlib, and batched forward passes for scoring.

Training is MLlib's multilayer perceptron (sigmoid hidden layers, softmax
output, L-BFGS over the distributed rows). It runs in rounds that continue from
the previous weights, so validation error is reported during training and a
saved model can be resumed. Scoring uses ``predict_batch_udf``: each task loads
the network once and runs the forward pass on Arrow batches in NumPy.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.tensors import argmax
from quarry.session import ship_package

log = logging.getLogger(__name__)

CLASSES = 10
SEED = 66478
ROWS_PER_PARTITION = 4_000


@dataclass
class TrainingRun:
    model: MultilayerPerceptronClassificationModel
    losses: list[float] = field(default_factory=list)
    validation_errors: list[float] = field(default_factory=list)


def _as_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("pixels"))).withColumn(
        "label_value", F.col("label").cast("double")
    )


def classifier(layers: list[int], max_iter: int, seed: int = SEED, initial_weights=None,
               block_size: int = 64) -> MultilayerPerceptronClassifier:
    options = dict(
        layers=layers, maxIter=max_iter, seed=seed, blockSize=block_size, labelCol="label_value",
        featuresCol="features", solver="l-bfgs", tol=1e-9,
    )
    if initial_weights is not None:
        options["initialWeights"] = initial_weights
    return MultilayerPerceptronClassifier(**options)


def evenly_spread(rows: DataFrame) -> DataFrame:
    """The rows in equal partitions, at least one for each core, as every training step waits for the largest."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, math.ceil(rows.count() / ROWS_PER_PARTITION)))


def error_rate(model: MultilayerPerceptronClassificationModel, rows: DataFrame) -> float:
    scored = model.transform(_as_features(rows))
    return scored.select(
        (F.lit(100.0) - F.lit(100.0) * F.count_if(F.col("prediction") == F.col("label_value")) / F.count(F.lit(1)))
    ).first()[0]


def fit_neural_classifier(train: DataFrame, validation: DataFrame | None = None, hidden: tuple[int, ...] = (128,),
                          classes: int = CLASSES, rounds: int = 4, iterations_per_round: int = 25,
                          seed: int = SEED, initial_weights=None) -> TrainingRun:
    """Train in ``rounds`` rounds; after each, record losses and validation error."""
    layers = [784, *hidden, classes]
    rows = evenly_spread(_as_features(train).select("features", "label_value")).persist()
    checked = None if validation is None else validation.select("pixels", "label").persist()
    run = None
    weights = initial_weights
    try:
        for step in range(rounds):
            model = classifier(layers, iterations_per_round, seed, weights).fit(rows)
            weights = model.weights
            if run is None:
                run = TrainingRun(model)
            run.model = model
            run.losses.extend(model.summary().objectiveHistory)
            if checked is not None:
                err = error_rate(model, checked)
                run.validation_errors.append(err)
                log.info("round %d: loss %.6f, validation error %.2f%%", step, run.losses[-1], err)
    finally:
        rows.unpersist()
        if checked is not None:
            checked.unpersist()
    return run


def probabilities(model: MultilayerPerceptronClassificationModel, images: DataFrame) -> DataFrame:
    """MLlib scoring: class probabilities as an array and the predicted class."""
    scored = model.transform(_as_features(images))
    return scored.withColumn("probabilities", vector_to_array(F.col("probability"))).withColumn(
        "prediction", argmax(F.col("probabilities"))
    ).drop("features", "label_value", "rawPrediction", "probability")


def perceptron_forward(weights: np.ndarray, layers: list[int]) -> Callable[[np.ndarray], np.ndarray]:
    """NumPy forward pass of an MLlib perceptron: sigmoid hidden layers, softmax output.

    MLlib stores each layer as a column-major (out x in) matrix followed by the bias.
    """
    mats = []
    offset = 0
    for n_in, n_out in zip(layers[:-1], layers[1:]):
        w = weights[offset:offset + n_in * n_out].reshape(n_in, n_out)
        offset += n_in * n_out
        b = weights[offset:offset + n_out]
        offset += n_out
        mats.append((w, b))

    def forward(x: np.ndarray) -> np.ndarray:
        a = x.astype(np.float64)
        for i, (w, b) in enumerate(mats):
            z = a @ w + b
            if i < len(mats) - 1:
                a = 1.0 / (1.0 + np.exp(-z))
            else:
                z = z - z.max(axis=1, keepdims=True)
                e = np.exp(z)
                a = e / e.sum(axis=1, keepdims=True)
        return a

    return forward


def batch_predict(df: DataFrame, make_predict_fn: Callable[[], Callable[[np.ndarray], np.ndarray]],
                  input_col: str = "pixels", output_col: str = "probabilities", width: int = CLASSES,
                  shape: list[int] | None = None, batch_size: int = 64) -> DataFrame:
    """Run a network's forward pass over ``input_col`` in Arrow batches of ``batch_size`` rows.

    ``make_predict_fn`` is called once per Python worker and returns a function
    from a ``(batch, *shape)`` array to a ``(batch, width)`` array. Any number of
    rows works, including zero and sizes that are not a multiple of the batch.
    """
    ship_package(df.sparkSession)
    udf = predict_batch_udf(
        make_predict_fn,
        return_type=T.ArrayType(T.DoubleType()),
        batch_size=batch_size,
        input_tensor_shapes=[shape or [784]],
    )
    return df.withColumn(output_col, udf(F.col(input_col)))
