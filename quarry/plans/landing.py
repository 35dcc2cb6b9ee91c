"""Landing-zone loads: list a folder, preview its files, and save CSV files as database tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.files import csv_scan, preview_text
from quarry.sources.warehouse import create_database

log = logging.getLogger(__name__)

LISTING = "landed_files"


def list_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under a landing folder with size and modification time (content not read)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", "length", "modificationTime")


def load_landing(spark: SparkSession, folder: str, files: dict[str, str], schemas: dict[str, T.StructType],
                 database: str, location: str) -> DataFrame:
    """Save each landed CSV file as a table of ``database``, replacing earlier copies.

    ``files`` maps a table name to a file (or folder) name inside ``folder``.
    The database is created at ``location`` if it does not exist. Returns one
    row per saved table with its row and column counts, read back from the table.
    The full listing of the folder is saved beside them as ``landed_files``.
    """
    create_database(spark, database, location)
    list_landing(spark, folder).write.mode("overwrite").format("parquet").saveAsTable(f"`{database}`.`{LISTING}`")
    results = []
    for table, name in files.items():
        path = f"{folder.rstrip('/')}/{name}"
        for line in preview_text(spark, path, 3):
            log.info("%s: %s", name, line)
        rows = csv_scan(spark, path, schemas[table])
        rows.write.mode("overwrite").format("parquet").saveAsTable(f"`{database}`.`{table}`")
        saved = spark.table(f"`{database}`.`{table}`")
        results.append(
            saved.select(
                F.lit(table).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.lit(len(saved.columns)).cast("int").alias("column_count"),
            )
        )
    out = results[0]
    for other in results[1:]:
        out = out.unionByName(other)
    return out
