"""Preparation, splitting and profiling of hourly rental rows for the demand model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Identifiers and the two counts that add up to the label (they would leak it).
DROPPED = ("instant", "dteday", "casual", "registered")
LABEL = "cnt"

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.drop(*names)


def number(text: Column) -> Column:
    """Text to double: a decimal number between optional white space, else null."""
    stripped = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(stripped.rlike(DECIMAL_TEXT), stripped.cast("double"))


def cast_all(df: DataFrame) -> DataFrame:
    """Every column read as a number, names and order kept."""
    return df.select(*[number(F.col(c)).alias(c) for c in df.columns])


def prepare(raw: DataFrame, dropped: tuple[str, ...] = DROPPED) -> DataFrame:
    """Raw hourly text rows to numeric rows; rows with nulls are kept."""
    return cast_all(drop_columns(raw, *dropped))


def feature_columns(df: DataFrame, label: str = LABEL) -> list[str]:
    """Columns whose name does not contain the label's name."""
    return [c for c in df.columns if label not in c]


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with no null (or NaN) in ``columns``."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.filter(condition)


def keyed_split(df: DataFrame, key: str = "instant", train_percent: int = 70) -> Column:
    """Split label from a hash of the key, stable on any cluster layout.

    The first 8 hex digits of the key's MD5, as an unsigned integer, modulo 100.
    """
    bucket = F.conv(F.substring(F.md5(F.col(key).cast("string")), 1, 8), 16, 10).cast("bigint") % 100
    return F.when(bucket < train_percent, "train").otherwise("test")


def random_split(df: DataFrame, train_weight: float = 0.7, seed: int = 17) -> DataFrame:
    """Label each row ``train`` or ``test`` at random, so the sides are disjoint and complete.

    The draw is a seeded hash of the row and of its number among equal rows: it is the same in
    every run and on any partitioning, and copies of a row are drawn apart. The row with the
    largest draw always tests and the one with the smallest always trains, so two or more
    rows never leave a side empty. Equal rows are counted before they are shuffled.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_copies")
    values = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in numbered.columns]
    drawn = numbered.withColumn("_draw", F.pmod(F.xxhash64(F.lit(seed), *values), F.lit(1 << 52)) / F.lit(float(1 << 52))).drop("_copy")
    lo, hi = drawn.agg(F.min("_draw"), F.max("_draw")).first()
    if lo is None:
        return drawn.withColumn("split", F.lit("train")).drop("_draw")
    split = (
        F.when(F.col("_draw") == F.lit(hi), "test")
        .when(F.col("_draw") == F.lit(lo), "train")
        .when(F.col("_draw") < train_weight, "train")
        .otherwise("test")
    )
    return drawn.withColumn("split", split).drop("_draw")


def category_codes(df: DataFrame, features: list[str], max_categories: int = 4) -> DataFrame:
    """Which features are categorical (at most ``max_categories`` values) and each value's code.

    The code of 0.0 is 0 when present; other values ascend from there. One pass
    of approximate distinct counts (a one-row result) rules out the features
    with many values, so only the few candidate features are unpivoted and
    made distinct exactly; no continuous feature's values are ever shuffled.
    """
    spark = df.sparkSession
    empty = spark.createDataFrame([], "feature string, value double, code int")
    if not features:
        return empty
    approx = df.agg(*[F.approx_count_distinct(f, 0.05).alias(f) for f in features]).first()
    candidates = [f for f in features if approx[f] <= 2 * max_categories + 2]
    if not candidates:
        return empty
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in candidates])
        ).alias("p")
    ).select("p.*")
    distinct = pairs.filter(F.col("value").isNotNull()).distinct()
    sizes = distinct.groupBy("feature").agg(F.count(F.lit(1)).alias("n_values"))
    small = sizes.filter(F.col("n_values") <= max_categories).select("feature")
    # One row per candidate feature: the broadcast side is bounded by the feature count.
    kept = distinct.join(F.broadcast(small), "feature")
    has_zero = F.max((F.col("value") == 0.0).cast("int")).over(Window.partitionBy("feature"))
    ordered = F.when(F.col("value") == 0.0, 0).otherwise(
        F.row_number().over(Window.partitionBy("feature", F.col("value") == 0.0).orderBy("value")) - 1 + has_zero
    )
    return kept.select("feature", "value", ordered.cast("int").alias("code"))


def column_profile(raw: DataFrame, dropped: tuple[str, ...] = DROPPED) -> DataFrame:
    """Type, gaps, unreadable numbers, distinct texts and range of every text column.

    Cells are first counted per column and text, which is the only large shuffle and makes the
    distinct counts exact; the number rule then reads each distinct text once.
    """
    spark = raw.sparkSession
    columns = [(i, f.name, f.dataType.simpleString(), None if f.name in dropped else "double") for i, f in enumerate(raw.schema, 1)]
    every = spark.createDataFrame(columns, "position int, column_name string, raw_type string, prepared_type string")
    cells = F.array(*(F.struct(F.lit(i).alias("position"), F.col(name).cast("string").alias("text")) for i, name, *_ in columns))
    texts = raw.select(F.inline(cells)).groupBy("position", "text").agg(F.count(F.lit(1)).alias("cells"))
    texts = texts.withColumn("number", number(F.col("text")))
    unreadable = F.col("text").isNotNull() & F.col("number").isNull()
    profile = texts.groupBy("position").agg(
        F.sum(F.when(F.col("text").isNull(), F.col("cells")).otherwise(0)).alias("null_cells"),
        F.sum(F.when(unreadable, F.col("cells")).otherwise(0)).alias("not_numbers"),
        F.count("text").alias("distinct_values"), F.min("number").alias("min_value"), F.max("number").alias("max_value"),
    )
    joined = every.join(F.broadcast(profile), "position", "left")  # one row per column
    return joined.fillna(0, ["null_cells", "not_numbers", "distinct_values"])


def hourly_profile(df: DataFrame, value: str = LABEL, hour: str = "hr") -> DataFrame:
    """Rows, total and mean of ``value`` for each hour of day."""
    rows = df.filter(F.col(hour).isNotNull() & F.col(value).isNotNull())
    return rows.groupBy(hour).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(value).alias(f"total_{value}"),
        F.avg(value).alias(f"mean_{value}"),
    )


def predicted_profile(predictions: DataFrame, label: str = LABEL, hour: str = "hr") -> DataFrame:
    """Actual against predicted demand by hour, the data behind the comparison chart."""
    return predictions.groupBy(hour).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(label).alias(f"mean_{label}"),
        F.avg("prediction").alias("mean_prediction"),
    )


def rmse(df: DataFrame, label: str = LABEL, prediction: str = "prediction") -> Column:
    """Root mean squared error as an aggregate column."""
    return F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2)))


def prediction_view(df: DataFrame, label: str = LABEL, features: list[str] | None = None) -> DataFrame:
    """Label, prediction, then the features in input order."""
    return df.select(label, "prediction", *(features or []))
