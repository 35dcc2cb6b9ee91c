"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pyarrow as pa
import pyarrow.compute as pc


def duck(root: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with every table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table()


def _plain(column: pa.ChunkedArray) -> list:
    kind = column.type
    if pa.types.is_timestamp(kind):
        return pc.cast(column.cast(pa.timestamp("us")), pa.int64()).to_pylist()
    if pa.types.is_date(kind):
        return pc.cast(column, pa.int32()).to_pylist()
    return column.to_pylist()


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in value.items())
    if isinstance(value, bytes):
        return value.hex()
    return value


def table_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    values = [_plain(table.column(c)) for c in columns]
    rows = [tuple(_norm(v) for v in row) for row in zip(*values)]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(df, expected: pa.Table, float_tol: float = 1e-6) -> None:
    """Multiset equality of a Spark DataFrame and an Arrow table, by column name."""
    got = df.toArrow()
    columns = got.column_names
    assert sorted(columns) == sorted(expected.column_names), (columns, expected.column_names)
    left, right = table_rows(got, columns), table_rows(expected, columns)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= float_tol * max(1.0, abs(y)), (a, b)
            else:
                assert x == y, (a, b)
