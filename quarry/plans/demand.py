"""Hourly bike-demand jobs over a folder holding the ``hourly_rentals`` table.

The table holds the rental CSV as read with a header: every column is text.
``demand_model_training`` is the main job: prepare, split, tune boosted trees
by cross-validation, save the model, score the held-out rows, stage them as
legacy Parquet and replace the warehouse table ``Predictions``. The reports
(grid, evaluation, profiles, batch scoring) reuse the saved model of the same
input, so one input is fitted once.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.demand import (
    DROPPED,
    LABEL,
    cast_all,
    category_codes,
    column_profile,
    complete_rows,
    feature_columns,
    hourly_profile,
    keyed_split,
    number,
    predicted_profile,
    prepare,
    random_split,
    rmse,
)
from quarry.operators.demand_model import (
    evenly_spread,
    fit_demand_model,
    fit_settings,
    grid_results,
    score,
    settings_before,
    side_by_side,
)
from quarry.session import checkpoint_root, content_key, load_saved, path_exists, read_table, stored, work_dir
from quarry.sources.warehouse import create_database, warehouse_overwrite

# Bumped whenever the fitted model changes, so saved models of older code are not reused.
MODEL_VERSION = 1

RENTALS = "hourly_rentals"
SPLIT_SEED = 7
WAREHOUSE_DB = "quarry_warehouse"
QUARTERS = ("2024-01-01", "2024-04-01", "2024-07-01", "2024-10-01")


def prepared_rows(spark: SparkSession, root: str) -> DataFrame:
    return prepare(read_table(spark, root, RENTALS))


def demand_feature_prep(spark: SparkSession, root: str) -> DataFrame:
    """Raw text rows to numeric rows without identifiers or leaking counts."""
    return prepared_rows(spark, root)


def demand_keyed_split(spark: SparkSession, root: str) -> DataFrame:
    """Train/test by a hash of the record id: the same on any cluster layout."""
    raw = read_table(spark, root, RENTALS)
    return raw.select("instant", keyed_split(raw, "instant").alias("split"))


def demand_random_split(spark: SparkSession, root: str) -> DataFrame:
    """About 70/30 random train/test labels over all prepared rows."""
    return random_split(prepared_rows(spark, root), 0.7, SPLIT_SEED)


def _valid(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    prepared = prepared_rows(spark, root)
    features = feature_columns(prepared)
    return complete_rows(prepared, features + [LABEL]), features


def demand_category_codes(spark: SparkSession, root: str) -> DataFrame:
    """Categorical features (at most four values) and the code of each value."""
    valid, features = _valid(spark, root)
    return category_codes(valid, features, 4)


def demand_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, total and mean rentals per hour of day."""
    return hourly_profile(prepared_rows(spark, root))


def _split(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """Complete rows with their side, and the features. Texts are read and sides drawn once, however often the rows are used."""
    work = work_dir(spark, "demand_rows")
    prepared = stored(prepared_rows(spark, root), f"{work}/prepared")
    features = feature_columns(prepared)
    valid = complete_rows(prepared, features + [LABEL])
    return stored(random_split(valid, 0.7, SPLIT_SEED), f"{work}/split"), features


def trained_model(spark: SparkSession, root: str, retrain: bool = False) -> tuple[PipelineModel, DataFrame, list[str]]:
    """The fitted model for these rows, its split rows and features.

    Saved models are named after the rows' content, so changed data never meets an old
    model. With ``retrain`` a model is always fitted.
    """
    split, features = _split(spark, root)
    path = f"{checkpoint_root(spark)}/demand-model-v{MODEL_VERSION}-{content_key(split)}"
    saved = None if retrain else load_saved(spark, PipelineModel.load, path)
    if saved is not None:
        return saved, split, features
    train = split.filter(F.col("split") == "train").drop("split")
    model = fit_demand_model(train, features)
    model.write().overwrite().save(path)
    return model, split, features


def _test_predictions(spark: SparkSession, root: str, retrain: bool = False) -> tuple[DataFrame, PipelineModel, DataFrame, list[str]]:
    model, split, features = trained_model(spark, root, retrain)
    test = split.filter(F.col("split") == "test").drop("split")
    scored = score(model, test, features)
    return scored.select(LABEL, "prediction", *features), model, split, features


def demand_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Tune, fit, save, score held-out rows and publish them to the warehouse."""
    return _train_and_publish(spark, root)[0]


def _train_and_publish(spark: SparkSession, root: str) -> tuple[DataFrame, PipelineModel, DataFrame]:
    predictions, model, split, _ = _test_predictions(spark, root, retrain=True)
    work = work_dir(spark, "demand_publish")
    create_database(spark, WAREHOUSE_DB, f"{checkpoint_root(spark)}/{WAREHOUSE_DB}")
    published = warehouse_overwrite(
        predictions, f"{WAREHOUSE_DB}.Predictions", staging=f"{work}/predictions_staged"
    )
    return published, model, split


def demand_run_report(spark: SparkSession, root: str, runs: str | None = None) -> DataFrame:
    """Train and publish once, add the run's counts, settings and error to the table ``runs``, and return them.

    Earlier runs stay in the table, by default the folder demand-runs beside the checkpoints.
    """
    read_rows = read_table(spark, root, RENTALS).count()
    _, model, split = _train_and_publish(spark, root)
    published = spark.table(f"{WAREHOUSE_DB}.Predictions")
    sides = split.agg(*(F.count_if(F.col("split") == side) for side in ("train", "test"))).first()
    size, error = published.agg(F.count(F.lit(1)), rmse(published)).first()
    depth, rounds, _ = min(grid_results(model), key=lambda r: r[2])
    run = (read_rows, read_rows - sum(sides), *sides, size, depth, rounds, error)
    kinds = [f"{name} bigint" for name in ("read_rows", "incomplete_rows", "train_rows", "test_rows", "published_rows")]
    record = spark.createDataFrame([run], ", ".join([*kinds, "max_depth int, max_iter int, rmse double"]))
    record.withColumn("finished_at", F.current_timestamp()).write.mode("append").parquet(runs or f"{checkpoint_root(spark)}/demand-runs")
    return record


def rental_table_profile(spark: SparkSession, root: str, shown: int = 5) -> DataFrame:
    """Schema and content of the raw rental table, column by column; prints some rows, raw and prepared."""
    raw = read_table(spark, root, RENTALS)
    raw.show(shown)
    prepare(raw).show(shown)
    return column_profile(raw)


def demand_backtest(spark: SparkSession, root: str, quarters: tuple[str, ...] = QUARTERS, **grid) -> DataFrame:
    """Error of the demand model on each quarter when it is trained on everything before it.

    The settings are chosen once, on the rows before the first quarter. Every test row's
    prediction is written to the table backtest in a fresh work folder.
    """
    raw = read_table(spark, root, RENTALS)
    day = F.when(F.col("dteday").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.col("dteday").try_cast("date"))
    dated = cast_all(raw.drop(*DROPPED)).columns
    rows = raw.select(*(number(F.col(c)).alias(c) for c in dated), day.alias("date")).where("date is not null")
    features = feature_columns(rows.drop("date"))
    rows = evenly_spread(complete_rows(rows, [*features, LABEL])).persist()
    out = f"{work_dir(spark, 'demand-backtest')}/backtest"
    try:
        settings = settings_before(rows, features, quarters[0], **grid)
        tests = []
        for start in quarters:
            first = F.lit(start).cast("date")
            past, quarter = rows.where(F.col("date") < first), rows.where((F.col("date") >= first) & (F.col("date") < F.add_months(first, 3)))
            size, mean = past.agg(F.count(F.lit(1)), F.avg(LABEL)).first()
            if size and not quarter.isEmpty():
                tests.append((past, quarter, {"quarter_start": first, "train_rows": F.lit(size).cast("bigint"), "baseline": F.lit(mean)}))
        models = side_by_side(lambda past: fit_settings(past, features, *settings), [(past,) for past, *_ in tests])
        for model, (_, quarter, facts) in zip(models, tests):
            scored = model.transform(quarter).select("date", *features, LABEL, "prediction")
            scored.withColumns(facts).write.mode("append").parquet(out)
    finally:
        rows.unpersist()
    if not path_exists(spark, out):
        return spark.createDataFrame([], "quarter_start date, train_rows bigint, test_rows bigint, rmse double, baseline_rmse double")
    predictions = spark.read.parquet(out)
    return predictions.groupBy("quarter_start", "train_rows").agg(
        F.count(F.lit(1)).alias("test_rows"), rmse(predictions).alias("rmse"), rmse(predictions, prediction="baseline").alias("baseline_rmse")
    )


def demand_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Mean 3-fold RMSE of each grid setting and which one was chosen."""
    model, _, _ = trained_model(spark, root)
    results = grid_results(model)
    best = min(results, key=lambda r: r[2])
    rows = [(d, i, m, (d, i, m) == best) for d, i, m in results]
    return spark.createDataFrame(rows, "max_depth int, max_iter int, mean_rmse double, is_best boolean")


def demand_model_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Held-out RMSE beside a training-mean baseline, with the row counts used."""
    predictions, _, split, _ = _test_predictions(spark, root)
    sides = split.agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("n_test"),
        F.avg(F.when(F.col("split") == "train", F.col(LABEL))).alias("train_mean"),
    ).first()
    errors = predictions.agg(
        rmse(predictions).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col(LABEL) - F.lit(sides["train_mean"]), 2))).alias("baseline_rmse"),
    ).first()
    row = (sides["valid_rows"], sides["n_train"], sides["n_test"], errors["rmse"], errors["baseline_rmse"])
    return spark.createDataFrame(
        [row], "valid_rows bigint, n_train bigint, n_test bigint, rmse double, baseline_rmse double"
    )


def demand_predicted_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean actual and predicted demand by hour on the held-out rows."""
    predictions, _, _, _ = _test_predictions(spark, root)
    return predicted_profile(predictions)


def demand_batch_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score every prepared row with complete features using the saved model."""
    model, _, features = trained_model(spark, root)
    rows = complete_rows(prepared_rows(spark, root), features)
    scored = score(model, rows, features).select("prediction", *features)
    create_database(spark, WAREHOUSE_DB, f"{checkpoint_root(spark)}/{WAREHOUSE_DB}")
    work = work_dir(spark, "demand_scoring")
    return warehouse_overwrite(scored, f"{WAREHOUSE_DB}.Predictions", staging=f"{work}/scores_staged")


# DuckDB: a cell is a number when it is a plain decimal between optional white space.
_NUMBER = (
    "CASE WHEN regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'),"
    " '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')"
    " THEN CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS {c}"
)
_COLUMNS = ["station", "season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit",
            "temp", "atemp", "hum", "windspeed", "cnt"]

FEATURE_PREP_SQL = "SELECT " + ", ".join(_NUMBER.format(c=c) for c in _COLUMNS) + " FROM hourly_rentals"

KEYED_SPLIT_SQL = """
SELECT instant,
       CASE WHEN CAST(('0x' || substr(md5(instant), 1, 8)) AS UBIGINT) % 100 < 70 THEN 'train' ELSE 'test' END
         AS split
FROM hourly_rentals
"""

HOURLY_PROFILE_SQL = f"""
WITH prepared AS ({FEATURE_PREP_SQL})
SELECT hr, CAST(count(*) AS BIGINT) AS rows, sum(cnt) AS total_cnt, avg(cnt) AS mean_cnt
FROM prepared WHERE hr IS NOT NULL AND cnt IS NOT NULL GROUP BY hr
"""

CATEGORY_CODES_SQL = f"""
WITH prepared AS ({FEATURE_PREP_SQL}),
valid AS (SELECT * FROM prepared WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _COLUMNS)}),
pairs AS (UNPIVOT valid ON {", ".join(_COLUMNS[:-1])} INTO NAME feature VALUE value),
distinct_pairs AS (SELECT DISTINCT feature, value FROM pairs),
small AS (SELECT feature FROM distinct_pairs GROUP BY feature HAVING count(*) <= 4)
SELECT feature, value,
       CAST(CASE WHEN value = 0 THEN 0
                 ELSE row_number() OVER (PARTITION BY feature, value = 0 ORDER BY value) - 1
                      + max(CASE WHEN value = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY feature) END AS INTEGER)
         AS code
FROM distinct_pairs JOIN small USING (feature)
"""

_CELLS = [*("instant", "dteday"), *_COLUMNS[:-1], "casual", "registered", "cnt"]
_KINDS = ", ".join(f"('{c}', {'NULL' if c in DROPPED else repr('double')})" for c in _CELLS)
TABLE_PROFILE_SQL = f"""
WITH kinds(column_name, prepared_type) AS (VALUES {_KINDS}),
places AS (
  SELECT CAST(row_number() OVER (ORDER BY column_index) AS INTEGER) AS position, column_name
  FROM duckdb_columns() WHERE table_name = 'hourly_rentals'
), cells AS (
  SELECT column_name, text
  FROM hourly_rentals UNPIVOT INCLUDE NULLS (text FOR column_name IN ({", ".join(_CELLS)}))
),
numbers AS (SELECT column_name, text AS cell, {_NUMBER.format(c="text").removesuffix(" AS text")} AS value FROM cells)
SELECT position, column_name, 'string' AS raw_type, any_value(prepared_type) AS prepared_type,
       CAST(count(*) FILTER (WHERE cell IS NULL) AS BIGINT) AS null_cells,
       CAST(count(*) FILTER (WHERE cell IS NOT NULL AND value IS NULL) AS BIGINT) AS not_numbers,
       CAST(count(DISTINCT cell) AS BIGINT) AS distinct_values, min(value) AS min_value, max(value) AS max_value
FROM numbers JOIN places USING (column_name) JOIN kinds USING (column_name)
GROUP BY position, column_name
"""
