"""Writers for published results: legacy Parquet staging, the warehouse table and databases."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession

LEGACY_PARQUET = "spark.sql.parquet.writeLegacyFormat"


def without_vectors(df: DataFrame) -> DataFrame:
    """Drop every column of ML vector type; warehouses have no such type."""
    keep = [f.name for f in df.schema.fields if not isinstance(f.dataType, VectorUDT)]
    return df.select(*keep)


def parquet_stage(df: DataFrame, path: str, legacy: bool = True) -> str:
    """Stage rows as Parquet for a bulk load, in the legacy layout older loaders read.

    The session's layout setting is restored afterwards, even on failure.
    """
    spark = df.sparkSession
    before = spark.conf.get(LEGACY_PARQUET, None)
    spark.conf.set(LEGACY_PARQUET, "true" if legacy else "false")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(LEGACY_PARQUET)
        else:
            spark.conf.set(LEGACY_PARQUET, before)
    return path


def warehouse_overwrite(df: DataFrame, table: str = "Predictions", url: str | None = None,
                        properties: dict | None = None, staging: str | None = None) -> DataFrame:
    """Replace a warehouse table with ``df`` minus its vector columns.

    With a JDBC ``url`` the rows go to that database (``properties`` carry the
    driver, credentials and ``batchsize``/``numPartitions``). Without one, the
    table is a catalog table of the session. When ``staging`` is given the rows
    are first staged there as legacy Parquet and loaded from the staged copy.
    Overwrite mode makes a second run replace, not append.
    """
    rows = without_vectors(df)
    if staging is not None:
        parquet_stage(rows, staging)
        rows = df.sparkSession.read.parquet(staging)
    if url is not None:
        rows.write.jdbc(url, table, mode="overwrite", properties=properties or {})
    else:
        rows.write.mode("overwrite").format("parquet").saveAsTable(table)
    return rows


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database if it does not exist yet, at ``location`` when given."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")
