"""File sources: CSV tables, folder listings and image files.

A listing has Spark's ``binaryFile`` columns (``path, modificationTime, length``
and, when read, ``content``). The functions that filter a listing take any such
DataFrame, so a stored listing and a live folder scan are handled alike.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None, **options) -> DataFrame:
    """Read CSV with a header. Without a schema nothing is inferred: every column is text."""
    reader = spark.read.option("header", "true").options(**options)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def csv_tables(spark: SparkSession, paths: dict[str, str], schemas: dict | None = None,
               **options) -> dict[str, DataFrame]:
    """Load related CSV files as named tables, each with its declared schema."""
    schemas = schemas or {}
    return {name: csv_scan(spark, path, schemas.get(name), **options) for name, path in paths.items()}


def preview_text(spark: SparkSession, path: str, lines: int = 5) -> list[str]:
    """The first lines of a text file or folder, for a look before loading."""
    return [r.value for r in spark.read.text(path).limit(lines).collect()]


def glob_regex(pattern: str) -> str:
    """A file-name glob as a regular expression: ``*`` any run, ``?`` one character."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "".join(out)


def in_folder(path: Column, folder: str, pattern: str = "*") -> Column:
    """True for paths directly inside ``folder`` whose name matches ``pattern`` (case-sensitive)."""
    return path.rlike("^" + re.escape(folder.rstrip("/")) + "/" + glob_regex(pattern) + "$")


def inventory(listing: DataFrame, folder: str, pattern: str = "*") -> DataFrame:
    """Files directly in ``folder`` matching ``pattern``, with size and modification time."""
    return listing.filter(in_folder(F.col("path"), folder, pattern)).select("path", "length", "modificationTime")


def file_inventory(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """List a live folder: path, length and modification time, without reading content."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "false")
        .load(folder)
    )
    return files.select("path", "length", "modificationTime")


def image_scan(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Read image files as bytes (``path, modificationTime, length, content``)."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)


def tag_of(path: Column, root: str) -> Column:
    """The folder name of ``root/<tag>/<file>``; empty for any other depth."""
    return F.regexp_extract(path, "^" + re.escape(root.rstrip("/")) + "/([^/]+)/[^/]+$", 1)


def labelled_files(listing: DataFrame, root: str) -> DataFrame:
    """Files exactly two levels below ``root``, each tagged with its folder name."""
    tagged = listing.withColumn("tag", tag_of(F.col("path"), root))
    return tagged.filter(F.col("tag") != "")


def labelled_image_scan(spark: SparkSession, root: str) -> DataFrame:
    """Scan a live ``root/<tag>/<file>`` tree; the folder name is each image's one tag."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return labelled_files(files, root)


def file_listing(spark: SparkSession, path: str, glob: str = "*", recursive: bool = True) -> DataFrame:
    """A folder tree as a listing with content (``path, modificationTime, length, content``)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true" if recursive else "false")
        .load(path)
    )


def text_files(spark: SparkSession, path: str) -> DataFrame:
    """Whole text files as ``path, modificationTime, content`` (one row per file)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "modificationTime", F.col("content").cast("string").alias("content"))
