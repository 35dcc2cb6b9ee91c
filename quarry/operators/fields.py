"""Which fields clients really send, beside those that the fixed event schema reads."""

from __future__ import annotations

import json
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.schemas import EVENT
from quarry.session import ship_package

SENT_FIELDS = "array<struct<path string, json_type string>>"


def _not_json(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# Numbers are only told apart by how they are written, so none is too long to read.
_JSON = json.JSONDecoder(parse_int=lambda digits: 0, parse_float=lambda digits: 0.5, parse_constant=_not_json)
_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}


def fields_of(body: bytes | None) -> frozenset[tuple[str, str]] | None:
    """Path and JSON type of every field in a message body; None unless the body is one JSON object."""
    try:
        sent = _JSON.decode((body or b"").decode("utf-8"))
    except (ValueError, RecursionError):
        return None
    if not isinstance(sent, dict):
        return None
    found: set[tuple[str, str]] = set()
    open_objects = [("", sent)]
    while open_objects:
        prefix, fields = open_objects.pop()
        for name, value in fields.items():
            # An escaped half of a surrogate pair can't be written as UTF-8.
            path = prefix + name.encode("utf-8", "replace").decode("utf-8")
            found.add((path, _TYPES[type(value)]))
            if isinstance(value, dict):
                open_objects.append((path + ".", value))
    return frozenset(found)


@lru_cache(maxsize=1000)
def _as_text(fields: frozenset[tuple[str, str]] | None) -> str | None:
    return None if fields is None else json.dumps([{"path": path, "json_type": kind} for path, kind in sorted(fields)])


def schema_paths(schema: T.StructType, prefix: str = "") -> list[str]:
    """Dotted paths of all fields of a schema, structs and their fields alike."""
    paths = []
    for field in schema:
        paths.append(prefix + field.name)
        if isinstance(field.dataType, T.StructType):
            paths += schema_paths(field.dataType, f"{prefix}{field.name}.")
    return paths


def sent_fields(body: Column) -> Column:
    """The fields of each message body as JSON text, equal for equal sets of fields; null for junk."""

    def read(bodies: pd.Series) -> pd.Series:
        return pd.Series([_as_text(fields_of(body)) for body in bodies], dtype=object)

    return F.pandas_udf(read, "string")(body)


def schema_drift(messages: DataFrame, schema: T.StructType = EVENT) -> DataFrame:
    """Every path and JSON type that clients send, with its messages and first and last appearance.

    Redelivered messages count once. Messages have few different sets of fields, so they are counted
    by set first, and only the sets are taken apart into fields.
    """
    ship_package(messages.sparkSession)
    shapes = messages.select("partition", "sequenceNumber", "enqueuedTime", sent_fields(F.col("body")).alias("fields"))
    # Junk is left out after copies are, as Spark would read every body twice to leave it out before.
    once = shapes.dropDuplicates(["partition", "sequenceNumber"]).where(F.col("fields").isNotNull())
    counted = once.groupBy("fields").agg(
        F.count(F.lit(1)).alias("messages"), F.min("enqueuedTime").alias("first_seen"), F.max("enqueuedTime").alias("last_seen")
    )
    return counted.select(F.explode(F.from_json("fields", SENT_FIELDS)).alias("field"), "messages", "first_seen", "last_seen").groupBy(
        F.col("field.path").alias("path"), F.col("field.json_type").alias("json_type")
    ).agg(
        F.sum("messages").alias("messages"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    ).withColumn("in_schema", F.col("path").isin(schema_paths(schema)))
