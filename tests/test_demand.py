"""Demand preparation, splits, category codes, metrics and the tuned model on planted data."""

from __future__ import annotations

import hashlib
import math
import random
import threading

from pyspark.sql import functions as F

from quarry.operators.demand import (
    category_codes,
    complete_rows,
    feature_columns,
    hourly_profile,
    keyed_split,
    number,
    prepare,
    random_split,
    rmse,
)
from quarry.operators.demand_model import evenly_spread, fit_demand_model, grid_results, score


def test_number_reads_plain_decimals_only(spark):
    cells = [("12.0",), (" 0.5 ",), ("",), ("NA",), ("0,62",), ("-3",), (None,), (".25",), ("1e2",), ("abc",)]
    got = [r[0] for r in spark.createDataFrame(cells, "c string").select(number(F.col("c"))).collect()]
    assert got == [12.0, 0.5, None, None, None, -3.0, None, 0.25, 100.0, None]


def test_prepare_drops_leaking_columns(spark):
    raw = spark.createDataFrame([("1", "2023-01-01", "3", "4", "7", "5")],
                                "instant string, dteday string, casual string, registered string, cnt string, hr string")
    prepared = prepare(raw)
    assert prepared.columns == ["cnt", "hr"]
    assert feature_columns(prepared.withColumn("cnt_lag", F.lit(1.0))) == ["hr"]


def test_keyed_split_matches_md5_rule(spark):
    ids = [str(i) for i in range(200)] + ["7", "7"]
    df = spark.createDataFrame([(i,) for i in ids], "instant string")
    got = [r[0] for r in df.select(keyed_split(df, "instant")).collect()]
    want = ["train" if int(hashlib.md5(i.encode()).hexdigest()[:8], 16) % 100 < 70 else "test" for i in ids]
    assert got == want


def test_random_split_is_disjoint_complete_and_never_empty(spark):
    df = spark.range(6000).withColumn("x", F.col("id") % 7)
    split = random_split(df, 0.7, seed=3)
    assert split.count() == 6000
    share = split.filter("split = 'train'").count() / 6000
    assert abs(share - 0.7) < 0.02
    for n in (2, 3, 5):
        tiny = random_split(spark.range(n), 0.7, seed=1)
        assert {r["split"] for r in tiny.collect()} == {"train", "test"}
    equal = random_split(spark.range(5000).select(F.lit(1).alias("x")), 0.7, seed=3)  # copies are drawn apart
    assert abs(equal.filter("split = 'train'").count() / 5000 - 0.7) < 0.02
    assert {r["split"] for r in random_split(spark.range(2).select(F.lit(None).alias("x")), 0.7).collect()} == {"train", "test"}


def test_category_codes_rule(spark):
    rows = [(float(a), float(b), float(c)) for a, b, c in
            [(1, -1, 0.1), (2, 0, 0.2), (3, 1, 0.3), (4, 0, 0.4), (1, 1, 0.5)]]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["feature"], r["value"]): r["code"] for r in category_codes(df, ["a", "b", "c"]).collect()}
    assert got == {("a", 1.0): 0, ("a", 2.0): 1, ("a", 3.0): 2, ("a", 4.0): 3,
                   ("b", -1.0): 1, ("b", 0.0): 0, ("b", 1.0): 2}


def test_rmse_and_profile(spark):
    df = spark.createDataFrame([(1.0, 1.0, 0.0), (5.0, 2.0, 0.0), (0.0, 4.0, 1.0)], "cnt double, prediction double, hr double")
    assert math.isclose(df.agg(rmse(df)).first()[0], math.sqrt(25 / 3), rel_tol=1e-12)
    prof = {r["hr"]: (r["rows"], r["total_cnt"], r["mean_cnt"]) for r in hourly_profile(df).collect()}
    assert prof == {0.0: (2, 6.0, 3.0), 1.0: (1, 0.0, 0.0)}


def test_planted_demand_model_beats_mean(spark):
    rng = random.Random(5)
    rows = []
    for i in range(720):
        hr = float(i % 24)
        temp = round(rng.random(), 2)
        season = float(1 + i % 4)
        level = float(i % 5)
        cnt = 20 + 100 * (hr in (8.0, 17.0)) + round(50 * temp)
        rows.append((season, level, hr, temp, float(cnt)))
    df = spark.createDataFrame(rows, "season double, level double, hr double, temp double, cnt double")
    split = random_split(complete_rows(df, df.columns), 0.7, seed=2)
    train = split.filter("split = 'train'").drop("split")
    test = split.filter("split = 'test'").drop("split")
    features = feature_columns(df)
    model = fit_demand_model(train, features, depths=(2, 5), iterations=(10,), folds=3)
    assert len(grid_results(model)) == 2
    indexer = model.stages[1]
    assert set(indexer.categoryMaps) == {0}  # season has 4 values; level has 5
    mean = train.agg(F.avg("cnt")).first()[0]
    scored = score(model, test, features)
    err = scored.agg(rmse(scored)).first()[0]
    base = test.agg(F.sqrt(F.avg(F.pow(F.col("cnt") - F.lit(mean), 2)))).first()[0]
    assert err < base
    unseen = spark.createDataFrame([(9.0, 1.0, 8.0, 0.5, 0.0)], df.schema)
    assert score(model, unseen, features).first()["prediction"] is None


def test_random_split_does_not_depend_on_partitions(spark):
    rows = spark.range(2000).selectExpr("id % 900 as a", "cast(id % 900 as string) as b")
    two, eight = (random_split(rows.repartition(n), 0.7, seed=5) for n in (2, 8))
    assert sorted(map(tuple, two.collect())) == sorted(map(tuple, eight.collect()))
    assert two.count() == 2000


def test_backtest_trains_on_the_past_only(spark, scratch):
    from quarry.plans.demand import demand_backtest

    # Made up: demand hangs on the hour, and doubles in the last quarter, which no earlier row tells.
    days = ["2023-08-01", "2023-11-01", "2024-02-01", "2024-05-01", "not a day"]
    rows = [(str(i), day, str(hour), str(i % 2), "0", "0", str((10 + 5 * hour) * (2 if day == "2024-05-01" else 1)))
            for i, (day, hour) in enumerate((d, h) for d in days for h in list(range(12)) * 3)]
    table = spark.createDataFrame(rows, "instant string, dteday string, hr string, yr string, casual string, registered string, cnt string")
    table.write.parquet(f"{scratch}/hourly_rentals.parquet")
    found = demand_backtest(spark, scratch, ("2024-01-01", "2024-04-01", "2024-07-01"), depths=(3,), iterations=(2,)).orderBy("quarter_start").collect()
    assert [(str(r["quarter_start"]), r["train_rows"], r["test_rows"]) for r in found] == [("2024-01-01", 72, 36), ("2024-04-01", 108, 36)]
    assert found[0]["rmse"] < 0.5 * found[0]["baseline_rmse"] and found[1]["rmse"] > 30


def test_training_and_reports_share_rows_that_were_read_once(spark, scratch):
    from quarry.plans.demand import _split

    rows = [(str(i), str(i % 24), str(i % 9) if i else "none") for i in range(50)]
    spark.createDataFrame(rows, "instant string, hr string, cnt string").write.parquet(f"{scratch}/hourly_rentals.parquet")
    split, features = _split(spark, scratch)
    assert features == ["hr"] and split.count() == 49
    plan = split._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan and "xxhash64" not in plan


def test_training_rows_lie_in_few_partitions(spark):
    rows = evenly_spread(spark.range(1000).repartition(40))
    assert rows.rdd.getNumPartitions() == 1 and rows.count() == 1000
    assert [evenly_spread(spark.range(n)).rdd.getNumPartitions() for n in (90_000, 250_000)] == [1, 3]


def test_each_depth_is_fitted_once_per_fold_with_the_errors_of_separate_fits(spark, monkeypatch):
    from pyspark.ml.regression import GBTRegressor
    from pyspark.ml.tuning import CrossValidator

    rows = spark.range(300).selectExpr("double(id % 12) as hr", "double(id % 7) as level", "double((id % 12) * 5 + id % 7) as cnt")
    fits, fit = [], GBTRegressor._fit
    monkeypatch.setattr(GBTRegressor, "_fit", lambda self, data: fits.append(self.getMaxIter()) or fit(self, data))
    grid = dict(depths=(2,), iterations=(1, 3), folds=2)
    found = grid_results(fit_demand_model(rows, ["hr", "level"], **grid))
    assert fits == [3, 3, 3]
    monkeypatch.setattr("quarry.operators.demand_model.BoostingValidator", CrossValidator)
    separate = grid_results(fit_demand_model(rows, ["hr", "level"], **grid))
    assert all(math.isclose(a[2], b[2], rel_tol=1e-9) and a[:2] == b[:2] for a, b in zip(found, separate, strict=True))


def test_the_model_of_all_rows_is_fitted_beside_those_of_the_folds(spark, monkeypatch):
    from pyspark.ml.regression import GBTRegressor

    rows = spark.range(300).selectExpr("double(id % 12) as hr", "double(id % 7) as level", "double((id % 12) * 5 + id % 7) as cnt")
    together, fit = threading.Barrier(3, timeout=60), GBTRegressor._fit
    monkeypatch.setattr(GBTRegressor, "_fit", lambda self, data: together.wait() >= 0 and fit(self, data))
    model = fit_demand_model(rows, ["hr", "level"], depths=(2,), iterations=(1, 3), folds=2)
    assert model.stages[-1].bestModel.getNumTrees == 3


def test_a_smaller_setting_is_kept_when_it_predicts_best(spark):
    rng = random.Random(3)
    rows = spark.createDataFrame([(rng.random(), rng.random()) for _ in range(80)], "hr double, cnt double")  # nothing to learn
    model = fit_demand_model(rows, ["hr"], depths=(1, 4), iterations=(1, 8), folds=2)
    depth, rounds, _ = min(grid_results(model), key=lambda r: r[2])
    best = model.stages[-1].bestModel
    assert (depth, rounds) != (4, 8) and (best.getMaxDepth(), best.getNumTrees) == (depth, rounds)
