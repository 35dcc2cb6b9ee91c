"""Fields found in message bodies; the bodies are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.operators.fields import fields_of, schema_drift


@pytest.mark.parametrize("body", [
    None, b"", b"[1]", b"5", b'{"a": NaN}', b'{"a": 1} {"b": 2}', b"{'a': 1}", b'{"a": 1', b'{"a": "\xff"}', b'{"a":' * 100_000,
])
def test_junk_has_no_fields(body):
    assert fields_of(body) is None


def test_types_and_paths():
    body = '{"a": {"B ": 1e3, "c": [{"d": 1}], "a.b": true}, "é": null, "x": 1, "x": {"y": -2}, "s": "1", "n": %s}' % ("9" * 5000)
    assert fields_of(body.encode()) == {
        ("a", "object"), ("a.B ", "decimal"), ("a.c", "array"), ("a.a.b", "boolean"), ("é", "null"),
        ("x", "object"), ("x.y", "integer"), ("s", "string"), ("n", "integer"),
    }
    assert fields_of(b'{"\\ud800": 1}') == {("?", "integer")}
    assert fields_of(b" {} ") == frozenset()


def test_drift_counts_redelivered_messages_once(spark):
    start = dt.datetime(2026, 3, 2)
    bodies = [
        b'{"eventName": "a", "eventParams": {"amount": 1}}', b'{"eventName": "a", "eventParams": {"amount": 1.5, "bundleId": "mid"}}',
        b'{"eventName": 7}', b"junk", None, b'{"eventName": "b", "eventParams": {"amount": 2}}',
    ]
    rows = [(str(n % 2), n // 2, start + dt.timedelta(minutes=n), body) for n, body in enumerate(bodies)]
    messages = spark.createDataFrame(
        rows[::-1] + rows[:3], "partition string, sequenceNumber long, enqueuedTime timestamp, body binary"
    )
    got = {(r["path"], r["json_type"]): r for r in schema_drift(messages).collect()}
    at = {key: (r["messages"], (r["first_seen"] - start).seconds // 60, (r["last_seen"] - start).seconds // 60) for key, r in got.items()}
    assert at == {
        ("eventName", "string"): (3, 0, 5), ("eventName", "integer"): (1, 2, 2), ("eventParams", "object"): (3, 0, 5),
        ("eventParams.amount", "integer"): (2, 0, 5), ("eventParams.amount", "decimal"): (1, 1, 1),
        ("eventParams.bundleId", "string"): (1, 1, 1),
    }
    assert {path for (path, _), r in got.items() if not r["in_schema"]} == {"eventParams.bundleId"}
