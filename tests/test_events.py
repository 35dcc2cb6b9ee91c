"""Event decoding, windowed KPIs under a watermark, audits and the wire round trip."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from quarry.functions.events import body_text, parse_event
from quarry.operators.events import (
    PARSE_OUTCOMES,
    bookings,
    bundle_revenue,
    clean_events,
    closed_windows,
    decode_events,
    event_counts,
    late_events,
    parse_audit,
    republish,
)
from quarry.schemas import ENVELOPE, PURCHASE_FIELDS

BASE = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp())


def envelopes(spark, bodies, enqueued=None):
    rows = []
    for i, body in enumerate(bodies):
        when = enqueued[i] if enqueued else dt.datetime(2024, 1, 1) + dt.timedelta(seconds=i)
        rows.append((body, "0", str(i), i, when, None, None, None))
    return spark.createDataFrame(rows, ENVELOPE)


def event(name, minute, amount=None):
    params = {"device_id": "d1"}
    if amount is not None:
        params["amount"] = amount
    return json.dumps({"eventName": name, "eventTime": BASE + minute * 60, "eventParams": params}).encode()


def test_parse_cases(spark):
    # Made-up message bodies, several deliberately malformed.
    bodies = [
        b'{"eventName": "a", "eventTime": 1700000000}',
        b'{"eventName": "a", "eventTime": "2024-01-01T00:00:01Z"}',
        b'{"eventName": "a", "eventTime": 1700000000.5}',
        b'{"eventName": "a", "eventTime": "1700000000"}',
        b'{"eventName": "a", "eventTime": 1, "eventParams": {"scoreAdjustment": "x", "platform": "ios"}}',
        b'{"eventName": "a", "eventTime": 1, "unknown": [1, 2]}',
        b"junk",
        b"",
        None,
    ]
    df = envelopes(spark, bodies).select(parse_event(body_text(F.col("body"))).alias("e"))
    rows = df.select(
        F.col("e").isNull().alias("null"),
        F.col("e.eventName").alias("name"),
        F.unix_seconds("e.eventTime").alias("t"),
        F.col("e.eventParams.scoreAdjustment").alias("score"),
        F.col("e.eventParams.platform").alias("platform"),
    ).collect()
    assert rows[0]["t"] == 1700000000
    assert rows[1]["t"] == int(dt.datetime(2024, 1, 1, 0, 0, 1, tzinfo=dt.timezone.utc).timestamp())
    assert rows[2]["t"] is None and rows[2]["name"] == "a"
    assert rows[3]["t"] is None
    assert rows[4]["score"] is None and rows[4]["platform"] == "ios"
    assert rows[5]["t"] == 1
    assert rows[6]["name"] is None and rows[6]["t"] is None and not rows[6]["null"]
    assert rows[7]["null"] and rows[8]["null"]


def test_parse_audit_counts_every_outcome(spark):
    # Made-up bodies: missing, empty, junk and one good event.
    bodies = [None, b"", b"[]", b"null", b"<xml/>", b'{"eventName": "a"}', event("installEvent", 1)]
    got = {r["outcome"]: r["messages"] for r in parse_audit(envelopes(spark, bodies)).collect()}
    assert set(got) == set(PARSE_OUTCOMES)
    assert got == {"null_body": 1, "empty_body": 1, "not_an_event": 3, "no_event_time": 1, "ok": 1}


def test_clean_events_drop_untimed_and_keep_copies(spark):
    bodies = [event("a", 1), event("a", 1), b'{"eventName": "b"}', b"junk"]
    rows = clean_events(envelopes(spark, bodies)).collect()
    assert len(rows) == 2
    assert all(r["eventDate"] == dt.date(2024, 1, 1) for r in rows)


def _write_step(spark, folder, step, bodies):
    envelopes(spark, bodies).coalesce(1).write.parquet(f"{folder}/step={step:02d}")


def test_batch_bookings_match_stream_rule(spark):
    bodies = [event("purchaseEvent", 1, 0.1), event("purchaseEvent", 2, 0.2), event("PurchaseEvent", 3, 5.0),
              event("purchaseEvent", 7, None), event("purchaseEvent", 30, 1.0)]
    purchases = decode_events(envelopes(spark, bodies), PURCHASE_FIELDS)
    out = closed_windows(bookings(purchases, decoded=True), purchases.filter(F.col("eventName") == "purchaseEvent"))
    got = {(int(r["window_start"].timestamp()) - BASE) // 60: r["bookings"] for r in out.collect()}
    assert got == {0: 0.3, 5: None}


def test_counts_batch_form(spark):
    bodies = [event("x", m) for m in (0, 1, 6, 30)]
    events = decode_events(envelopes(spark, bodies))
    out = closed_windows(event_counts(events, decoded=True), events)
    assert sorted(r["event_count"] for r in out.collect()) == [1, 2]


def test_bundle_revenue(spark):
    def purchase(bundle, amount):
        params = {"bundleId": bundle} if bundle is not None else {}
        if amount is not None:
            params["amount"] = amount
        return json.dumps({"eventName": "purchaseEvent", "eventTime": BASE, "eventParams": params}).encode()

    bodies = [purchase("cheap", 0.99), purchase("cheap", 0.99), purchase("promo", 0.0), purchase(None, None),
              purchase("mid", None), purchase("Mid", 9.99)]
    got = {r["bundleId"]: (r["purchases"], r["list_revenue"], r["reported_amount"])
           for r in bundle_revenue(envelopes(spark, bodies)).collect()}
    assert got == {"cheap": (2, 1.98, 1.98), "promo": (1, None, 0.0), None: (1, None, None),
                   "mid": (1, 9.99, None), "Mid": (1, None, 9.99)}


def test_republish_round_trip(spark):
    bodies = [event("purchaseEvent", 3, 9.99), event("installEvent", 4),
              b'{"eventName": "a", "eventTime": 1700000000000, "eventParams": {"scoreAdjustment": 5}}',
              b'{"eventName": "a", "eventTime": 5}']
    events = clean_events(envelopes(spark, bodies))
    messages = republish(events)
    back = messages.select(parse_event(F.col("body")).alias("e"), "partitionKey").select("e.*", "partitionKey")
    def canon(df):
        return sorted(r[0] for r in df.select(F.to_json(F.struct(
            "eventName", F.unix_micros("eventTime").alias("t"), "eventParams"))).collect())

    assert canon(events) == canon(back)
    assert sorted(r["partitionKey"] or "" for r in back.select("partitionKey").collect()) == ["", "", "d1", "d1"]
    assert all("null" not in r["body"] for r in messages.collect())
    assert messages.schema.simpleString() == "struct<body:string,partitionKey:string>"


def _late_brute_force(rows, delay=600, size=300, ahead=86400):
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0], rows[i][1], rows[i][2]))
    out = []
    for i in order:
        key = (rows[i][0], rows[i][1], rows[i][2])
        earlier = [rows[j][3] for j in order
                   if (rows[j][0], rows[j][1], rows[j][2]) < key and rows[j][3] is not None
                   and rows[j][3] <= rows[j][0] + ahead]
        t = rows[i][3]
        if not earlier or t is None or t > rows[i][0] + ahead:
            continue
        w = max(earlier) - delay
        if t - t % size + size <= w:
            out.append((rows[i][1], rows[i][2], w))
    return sorted(out)


@pytest.mark.parametrize("buckets", [2, 4])
def test_late_events_match_brute_force(spark, buckets):
    # Made-up arrivals: (enqueue second, partition, sequence, event second or None).
    arrivals = [(90, "5", 9, 3000), (90, "5", 9, 3000), (95, "5", 10, 100),
                (100, "0", 1, 1000), (101, "0", 2, 2000), (101, "1", 1, 1500), (101, "1", 1, 1500),
                (102, "0", 3, 1200), (103, "2", 1, None), (104, "0", 4, 400000), (105, "1", 2, 1900),
                (106, "0", 5, 2100), (107, "3", 1, 500)]
    bodies = [json.dumps({"eventName": "e", "eventTime": BASE + t}).encode() if t is not None else b"{}"
              for _, _, _, t in arrivals]
    rows = [(b, p, str(s), s, dt.datetime.fromtimestamp(BASE + e, dt.timezone.utc).replace(tzinfo=None), None, None,
             None) for (e, p, s, _), b in zip(arrivals, bodies)]
    df = spark.createDataFrame(rows, ENVELOPE)
    got = sorted((r["partition"], r["sequenceNumber"], int(r["watermark"].timestamp()) - BASE)
                 for r in late_events(df, buckets=buckets).collect())
    expected = _late_brute_force([(e + 0, p, s, t) for e, p, s, t in arrivals])
    assert got == expected


def test_optional_bound_on_future_times(spark):
    far = json.dumps({"eventName": "purchaseEvent", "eventTime": (BASE + 60) * 1000,
                      "eventParams": {"amount": 1.0}}).encode()
    bodies = [event("purchaseEvent", 1, 0.5), far, event("purchaseEvent", 30, 0.5)]
    msgs = envelopes(spark, bodies, [dt.datetime(2024, 1, 1, 0, m) for m in (1, 2, 30)])
    assert clean_events(msgs).count() == 3
    assert clean_events(msgs, max_ahead_seconds=86400).count() == 2
    assert clean_events(msgs, max_ahead_seconds=86400).columns == ["eventName", "eventTime", "eventParams", "eventDate"]
    kept = decode_events(msgs, PURCHASE_FIELDS, keep=("enqueuedTime",))
    bounded = closed_windows(bookings(msgs, max_ahead_seconds=86400),
                             kept.filter(F.unix_micros("eventTime") <= F.unix_micros("enqueuedTime") + 86400 * 10**6))
    assert [int(r["window_start"].timestamp()) - BASE for r in bounded.collect()] == [0]


def test_device_sessions_split_on_gaps(spark):
    from quarry.operators.events import device_sessions

    minutes = [0, 29, 59, 90, 90, 200]
    got = sorted((int(r["session_start"].timestamp()) - BASE, r["events"])
                 for r in device_sessions(clean_events(envelopes(spark, [event("x", m) for m in minutes]))).collect())
    assert got == [(0, 3), (90 * 60, 2), (200 * 60, 1)]


def test_strict_decoding(spark):
    from quarry.functions.events import money, parse_event

    # Made-up bodies with one fault each.
    cases = {
        '{"eventName": "a", "eventTime": 60}': ("a", 60), '{"eventName": "a", "eventTime": 60} junk': (None, None),
        "{'eventName': 'a'}": (None, None), '{"eventName": "a", "eventTime": "2026"}': ("a", None),
        '{"eventName": {"a": 1}, "eventTime": 60}': (None, 60), '{"eventName": ["a"], "eventTime": "12:30"}': (None, None),
        '{"eventName": "a"} {"eventName": "b"}': (None, None), '{"eventName": "a"}}': (None, None), "NaN": (None, None),
        '{"eventName": "a", "eventName": "b", "eventTime": null}': ("b", None), '{"eventName": "a"}, {"eventName": "b"}': (None, None),
        '{"eventName": 5, "eventTime": 60}': (None, 60), '{"eventName": "a", "eventTime": 1772409600000000000}': ("a", None),
        '{"eventName": "1970-01-01", "eventTime": "1970-01-01T00:01:00Z"}\n': ("1970-01-01", 60),
    }
    rows = spark.createDataFrame([(text,) for text in cases], "text string")
    event = parse_event(F.col("text"))
    got = {r[0]: (r[1], r[2]) for r in rows.select("text", event["eventName"], F.unix_seconds(event["eventTime"])).collect()}
    assert got == cases
    assert spark.range(1).select(money(F.lit(1e17)), money(F.lit(0.99))).first()[0] is None
    amounts = ['"NaN"', "1", "1.5", '"2"', "{}"]  # made up: only plain numbers count
    texts = spark.createDataFrame([(f'{{"eventParams": {{"amount": {x}}}}}',) for x in amounts], "text string")
    assert [r[0] for r in texts.select(parse_event(F.col("text"))["eventParams"]["amount"]).collect()] == [None, 1.0, 1.5, None, None]


def test_epoch_seconds_up_to_the_last_timestamp(spark):
    last = 9_223_372_036_854
    times = [0, -1, last, -last, last + 1, -last - 1, 2**63 - 1, -(2**63), 2**63]
    texts = spark.createDataFrame([(f'{{"eventTime": {t}}}',) for t in times], "text string")
    found = texts.select(F.unix_micros(parse_event(F.col("text"))["eventTime"])).collect()
    assert [r[0] for r in found] == [t * 1_000_000 if abs(t) <= last else None for t in times]


def test_event_times_are_taken_from_the_parsed_text_as_timestamps(spark):
    plan = clean_events(envelopes(spark, [event("a", 1)]))._jdf.queryExecution().optimizedPlan().toString()
    assert "TimestampType" in plan and "LongType" not in plan


def test_messages_are_parsed_once(spark):
    for job in (clean_events, parse_audit):
        plan = job(envelopes(spark, [event("a", 1)]))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == 1


def test_an_event_is_taken_out_of_the_parsed_text_once_for_all_fields(spark):
    plan = clean_events(envelopes(spark, [event("a", 1)]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("size(") == 1


def minutes_of(view):
    return {((r["s"] - BASE) // 60, r["event_count"], r["bookings"], r["closed"])
            for r in view.select("*", F.unix_seconds("window_start").alias("s")).collect()}


def test_restated_kpi(spark):
    from quarry.operators.events import restated_kpi

    log = envelopes(spark, [event("purchaseEvent", 1, 0.99), event("a", 2), event("a", 6), event("purchaseEvent", 11, 9.99)])
    log = log.union(log.where("sequenceNumber = 0"))  # redelivered
    rows = [(0, 3, 1.98), (5, 1, None)]
    published = spark.createDataFrame([(BASE + m * 60, n, b) for m, n, b in rows], "s long, event_count long, bookings double").select(
        F.timestamp_seconds("s").alias("window_start"), F.timestamp_seconds(F.col("s") + 300).alias("window_end"), "event_count", "bookings"
    )
    found = restated_kpi(log, published).select((F.unix_seconds("window_start") - BASE).alias("s"), "*").orderBy("s").collect()
    figures = [(r["event_count"], r["bookings"], r["published_count"], r["published_bookings"], r["changed"]) for r in found]
    assert figures == [(2, 0.99, 3, 1.98, True), (1, None, 1, None, False), (1, 9.99, None, None, True)]


def test_leaderboard_ranks(spark, monkeypatch):
    from quarry.operators import events as module

    monkeypatch.setattr(module, "SCORES_TOGETHER", 3)
    points = [(f"d{i % 40}", ("chess ", "chess", "go")[i % 3], i * 7 % 23 - 11) for i in range(200)]
    bodies = [json.dumps({"eventName": "scoreAdjustment", "eventTime": BASE, "eventParams": {"device_id": d, "game_keyword": g, "scoreAdjustment": p}}).encode() for d, g, p in points]
    totals = {}
    for device, game, score in points:
        totals[game.strip(), device] = totals.get((game.strip(), device), 0) + score
    log = envelopes(spark, bodies)
    found = {(r["game"], r["device_id"]): (r["score"], r["rank"]) for r in module.leaderboard(log.union(log)).collect()}
    assert found == {(g, d): (s, 1 + sum(other > s for (game, _), other in totals.items() if game == g)) for (g, d), s in totals.items()}


def test_a_session_goes_on_in_the_next_slice(spark):
    from quarry.operators.events import device_sessions

    minutes = [340, 359, 360, 380, 411, 730]
    found = device_sessions(clean_events(envelopes(spark, [event("x", m) for m in minutes])))
    assert sorted(r["events"] for r in found.collect()) == [1, 1, 4]


def test_install_cohorts_join_nothing(spark):
    from quarry.operators.events import install_cohorts

    sent = [event("purchaseEvent", 0, 1.0), event("installEvent", 1500), event("purchaseEvent", 1501, 2.5), event("purchaseEvent", 3000, 4.0),
            event("purchaseEvent", 5, 8.0).replace(b"d1", b"d2")]
    cohorts = install_cohorts(envelopes(spark, sent, [dt.datetime(2024, 1, 4)] * len(sent)))
    assert "Join" not in cohorts._jdf.queryExecution().executedPlan().toString()  # a join could gather every device on one machine
    found = {str(r[0]): tuple(r)[1:] for r in cohorts.collect()}
    assert found == {"2024-01-02": (1, 1, 2.5, 6.5, 7.5), "None": (1, 1, None, None, 8.0)}
