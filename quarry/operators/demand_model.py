"""The demand model: features, category indexing, tuned boosted trees and scoring.

All stages are ``pyspark.ml``; tree growth runs distributed (one aggregation
per tree level) and the fits of the cross-validation grid run side by side.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.demand import LABEL

# The tuning grid: tree depth and number of boosting rounds.
DEPTHS = (2, 5)
ITERATIONS = (10, 100)
FOLDS = 3
SEED = 42

# Every tree level is a job over all partitions, so partitions with few rows cost more than their rows.
ROWS_PER_PARTITION = 100_000


def assemble_features(columns: list[str], output: str = "rawFeatures", handle_invalid: str = "error"):
    """Pack numeric columns, in order, into one vector."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid=handle_invalid)


def index_features(max_categories: int = 4, input_col: str = "rawFeatures", output: str = "features"):
    """Treat vector slots with at most ``max_categories`` values as categories.

    Unseen values are kept in an extra bucket at scoring time instead of
    failing; ``score`` turns their predictions into nulls.
    """
    return VectorIndexer(inputCol=input_col, outputCol=output, maxCategories=max_categories, handleInvalid="keep")


def gbt(label: str = LABEL, seed: int = SEED, **params) -> GBTRegressor:
    """Gradient-boosted regression trees with squared loss and explicit seed."""
    options = dict(labelCol=label, featuresCol="features", seed=seed, checkpointInterval=10)
    options.update(params)
    return GBTRegressor(**options)


def evenly_spread(rows: DataFrame) -> DataFrame:
    """The rows in equal partitions whose number follows from the number of rows, however they were stored."""
    return rows.repartition(max(1, math.ceil(rows.count() / ROWS_PER_PARTITION)))


def side_by_side(work: Callable, arguments: list[tuple], parallelism: int = 6) -> list:
    """``work`` for each tuple of arguments, some at a time, as the small jobs of one fit leave most cores idle."""
    with ThreadPool(max(1, min(parallelism, len(arguments)))) as pool:
        return pool.starmap(inheritable_thread_target(SparkSession.active())(work), arguments, chunksize=1)


class BoostingValidator(CrossValidator):
    """``CrossValidator`` by RMSE for boosted trees that fits each depth only once per fold.

    Without subsampling a shorter fit is the beginning of a longer one, so a depth's longest fit
    gives the error after every number of rounds. The fits of all folds run side by side, together
    with one on all rows with the largest setting, which is the one wanted in the end as a rule.
    """

    def _fit(self, dataset: DataFrame) -> CrossValidatorModel:
        estimator, grid = self.getEstimator(), self.getEstimatorParamMaps()
        settings = [(params[estimator.maxDepth], params[estimator.maxIter]) for params in grid]
        longest = {depth: rounds for depth, rounds in sorted(settings)}
        largest = max(longest)
        folds = self._kFold(dataset)

        def fitted(fold: int | None, depth: int):
            """The errors after each round on the fold's other rows, or the model of all rows."""
            params = {estimator.maxDepth: depth, estimator.maxIter: longest[depth]}
            if fold is None:
                return estimator.fit(dataset, params)
            train, validation = folds[fold]
            # Dealt anew, each fold's rows go to other executors; else all fits wait for the few that hold the table.
            return estimator.fit(evenly_spread(train), params).evaluateEachIteration(validation, "squared")

        fits = [(None, largest), *((fold, depth) for depth in sorted(longest, reverse=True) for fold in range(len(folds)))]
        found = dict(zip(fits, side_by_side(fitted, fits, self.getParallelism())))
        by_fold = [[math.sqrt(found[fold, depth][rounds - 1]) for depth, rounds in settings] for fold in range(len(folds))]
        means, deviations = self._gen_avg_and_std_metrics(by_fold)
        chosen = means.index(min(means))
        best = found[None, largest] if settings[chosen] == (largest, longest[largest]) else estimator.fit(dataset, grid[chosen])
        return self._copyValues(CrossValidatorModel(best, means, None, deviations))


def cross_validate(estimator: GBTRegressor, label: str = LABEL, depths=DEPTHS, iterations=ITERATIONS,
                   folds: int = FOLDS, parallelism: int = 7, seed: int = SEED) -> CrossValidator:
    """Search depth x rounds by mean RMSE over ``folds`` folds, then refit the best on all rows."""
    grid = (
        ParamGridBuilder()
        .addGrid(estimator.maxDepth, list(depths))
        .addGrid(estimator.maxIter, list(iterations))
        .build()
    )
    evaluator = RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName="rmse")
    return BoostingValidator(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        numFolds=folds,
        parallelism=parallelism,
        seed=seed,
    )


def demand_pipeline(features: list[str], label: str = LABEL, max_categories: int = 4, **grid) -> Pipeline:
    """Assemble -> index categories -> cross-validated boosted trees, as one estimator."""
    return Pipeline(
        stages=[
            assemble_features(features),
            index_features(max_categories),
            cross_validate(gbt(label), label, **grid),
        ]
    )


def fit_demand_model(train: DataFrame, features: list[str], label: str = LABEL, **grid) -> PipelineModel:
    """Fit the pipeline; the training rows are cached for the many passes of the grid."""
    train = evenly_spread(train.select(*features, label)).persist()
    try:
        return demand_pipeline(features, label, **grid).fit(train)
    finally:
        train.unpersist()


def grid_results(model: PipelineModel) -> list[tuple[int, int, float]]:
    """(depth, rounds, mean RMSE) for each grid setting of a fitted pipeline."""
    cv: CrossValidatorModel = model.stages[-1]
    rows = []
    for params, metric in zip(cv.getEstimatorParamMaps(), cv.avgMetrics):
        named = {p.name: v for p, v in params.items()}
        rows.append((int(named["maxDepth"]), int(named["maxIter"]), float(metric)))
    return rows


def _known_categories(model: PipelineModel, features: list[str]) -> Column:
    """True when every categorical slot holds a value the indexer saw in training."""
    indexer = model.stages[1]
    condition = F.lit(True)
    for slot, codes in indexer.categoryMaps.items():
        condition = condition & F.col(features[slot]).isin([float(v) for v in codes])
    return condition


def score(model: PipelineModel, df: DataFrame, features: list[str]) -> DataFrame:
    """Append ``prediction``; rows with an unseen category get null rather than failing."""
    scored = model.transform(df)
    known = _known_categories(model, features)
    return scored.withColumn("prediction", F.when(known, F.col("prediction")))


def fit_settings(train: DataFrame, features: list[str], depth: int, rounds: int, label: str = LABEL) -> PipelineModel:
    """One boosted-tree model with given settings. Values unseen in training are scored like any other."""
    return Pipeline(stages=[assemble_features(features), index_features(), gbt(label, maxDepth=depth, maxIter=rounds)]).fit(train)


def settings_before(rows: DataFrame, features: list[str], start: str, depths=DEPTHS, iterations=ITERATIONS, label: str = LABEL) -> tuple[int, int]:
    """Depth and rounds that predict the three months before ``start`` best from the rows before those.

    ``rows`` has the column date. One fit per depth serves all numbers of rounds, as a shorter
    fit is the beginning of a longer one. Without rows to compare on, the largest settings are taken.
    """
    since = F.add_months(F.lit(start).cast("date"), -3)
    past, recent = rows.where(F.col("date") < since), rows.where((F.col("date") >= since) & (F.col("date") < F.lit(start).cast("date")))
    if past.isEmpty() or recent.isEmpty():
        return max(depths), max(iterations)

    def squared_errors(depth: int) -> list[float]:
        model = fit_settings(past, features, depth, max(iterations), label)
        ready = PipelineModel(model.stages[:-1]).transform(recent)
        return model.stages[-1].evaluateEachIteration(ready, "squared")

    found = dict(zip(depths, side_by_side(squared_errors, [(depth,) for depth in depths])))
    return min(((depth, rounds) for depth in depths for rounds in iterations), key=lambda s: found[s[0]][s[1] - 1])
