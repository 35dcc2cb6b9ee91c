"""Properties: the wire format round-trips, and results do not depend on partitioning."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.events import parse_event
from quarry.operators.demand import category_codes, keyed_split
from quarry.operators.events import bundle_revenue, clean_events, late_events, parse_audit, republish
from quarry.schemas import ENVELOPE

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
params = st.fixed_dictionaries(
    {},
    optional={
        "game_keyword": text, "app_name": text, "platform": text, "app_version": text, "device_id": text,
        "scoreAdjustment": st.integers(-1000, 1000), "client_event_time": st.integers(0, 4_000_000_000),
        "amount": st.floats(0, 1000, allow_nan=False).map(lambda x: round(x, 2)),
    },
)
event = st.fixed_dictionaries(
    {"eventTime": st.integers(0, 4_000_000_000)},
    optional={"eventName": text, "eventParams": params},
)


def as_envelopes(spark, events):
    start = dt.datetime(2026, 3, 2)
    rows = [(json.dumps(e).encode(), str(i % 3), str(i), i, start + dt.timedelta(seconds=i), None, None, None)
            for i, e in enumerate(events)]
    return spark.createDataFrame(rows, ENVELOPE)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=20))
def test_encode_then_parse_is_identity(spark, events):
    decoded = clean_events(as_envelopes(spark, events))
    back = republish(decoded).select(parse_event(F.col("body")).alias("e")).select("e.*")

    def canon(df):
        return sorted(r[0] for r in df.select(F.to_json(F.struct(
            "eventName", F.unix_micros("eventTime").alias("t"), "eventParams"))).collect())

    assert canon(decoded) == canon(back)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_results_do_not_depend_on_partitioning(spark):
    # Made-up events spread over a few hours, with repeats and out-of-order times.
    base = 1_772_409_600
    events = [{"eventName": "purchaseEvent" if i % 7 == 0 else "scoreAdjustment",
               "eventTime": base + (i * 37) % 5000,
               "eventParams": {"bundleId": ["cheap", "mid", "promo"][i % 3], "amount": 0.99, "device_id": str(i % 5)}}
              for i in range(300)]
    messages = as_envelopes(spark, events + events[:20])
    few, many = messages.coalesce(1), messages.repartition(7)
    assert _rows(parse_audit(few)) == _rows(parse_audit(many))
    assert _rows(bundle_revenue(few)) == _rows(bundle_revenue(many))
    assert _rows(late_events(few, buckets=3)) == _rows(late_events(many, buckets=5))
    keys = spark.range(500).selectExpr("cast(id as string) as instant", "cast(id % 3 as double) as a")
    assert _rows(keys.coalesce(1).select("instant", keyed_split(keys, "instant"))) == _rows(
        keys.repartition(9).select("instant", keyed_split(keys, "instant")))
    assert _rows(category_codes(keys.coalesce(1), ["a"])) == _rows(category_codes(keys.repartition(9), ["a"]))
