"""Listings, labelled scans, Parquet staging, warehouse overwrite and landing loads."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from quarry.plans.landing import load_landing
from quarry.sources.files import csv_scan, file_inventory, inventory, labelled_files
from quarry.sources.warehouse import LEGACY_PARQUET, parquet_stage, warehouse_overwrite

T0 = dt.datetime(2026, 3, 1)


def listing(spark, paths):
    return spark.createDataFrame([(p, T0, 1) for p in paths], "path string, modificationTime timestamp, length bigint")


def test_inventory_is_flat_and_case_sensitive(spark):
    paths = ["file:/in/a.pgm", "file:/in/b c.pgm", "file:/in/C.PGM", "file:/in/sub/d.pgm", "file:/inbox2/e.pgm",
             "file:/in/f.pgm.txt"]
    got = sorted(r["path"] for r in inventory(listing(spark, paths), "file:/in", "*.pgm").collect())
    assert got == ["file:/in/a.pgm", "file:/in/b c.pgm"]


def test_labelled_files_two_levels(spark):
    paths = ["file:/t/hat/1.pgm", "file:/t/Hard Hat/2.PGM", "file:/t/3.pgm", "file:/t/a/b/4.pgm", "file:/t/crème/5"]
    got = sorted((r["path"], r["tag"]) for r in labelled_files(listing(spark, paths), "file:/t").collect())
    assert got == [("file:/t/Hard Hat/2.PGM", "Hard Hat"), ("file:/t/crème/5", "crème"), ("file:/t/hat/1.pgm", "hat")]


def test_live_folder_inventory(spark, scratch):
    os.makedirs(f"{scratch}/in/sub")
    for name in ("a.pgm", "B.PGM", "sub/c.pgm"):
        with open(f"{scratch}/in/{name}", "wb") as fh:
            fh.write(b"x")
    got = [os.path.basename(r["path"]) for r in file_inventory(spark, f"{scratch}/in", "*.pgm").collect()]
    assert got == ["a.pgm"]


def test_stage_and_overwrite(spark, scratch):
    spark.conf.set(LEGACY_PARQUET, "false")
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 4.0)], "a double, b double")
    df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    parquet_stage(df.drop("features"), f"{scratch}/stage")
    assert spark.conf.get(LEGACY_PARQUET) == "false"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS wh_test LOCATION '{scratch}/wh'")
    for _ in range(2):
        out = warehouse_overwrite(df, "wh_test.Predictions", staging=f"{scratch}/staged")
    table = spark.table("wh_test.Predictions")
    assert table.columns == ["a", "b"] and table.count() == 2 and out.columns == ["a", "b"]


def test_landing_load_is_repeatable(spark, scratch):
    orders = spark.createDataFrame([(1, "x", 1.5), (2, "y", None)], "k bigint, s string, v double")
    orders.write.option("header", "true").csv(f"{scratch}/land/events.csv")
    assert csv_scan(spark, f"{scratch}/land/events.csv").schema.simpleString() == "struct<k:string,s:string,v:string>"
    for _ in range(2):
        out = load_landing(spark, f"{scratch}/land", {"events": "events.csv"}, {"events": orders.schema}, "land_db",
                           f"{scratch}/db")
        assert [(r["table_name"], r["row_count"], r["column_count"]) for r in out.collect()] == [("events", 2, 3)]
    assert spark.table("land_db.events").filter(F.col("v").isNull()).count() == 1
