"""Game-event operators. Each works on a batch or a streaming DataFrame alike.

The chain from broker envelope to KPI is: decode the body (``decode_events``),
drop events without a time (``clean_events``), then count or sum per five-minute
event-time window under a watermark (``event_counts`` and ``bookings``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.events import (
    body_text,
    bundle_price,
    encode_event,
    event_date,
    money,
    sent_event,
    typed_fields,
    window_end,
)
from quarry.schemas import EVENT, EVENT_TIME_ONLY, INSTALL_FIELDS, OUTCOME_FIELDS, PURCHASE_FIELDS, SCORE_FIELDS

WINDOW = "5 minutes"
DELAY = "10 minutes"
PURCHASE = "purchaseEvent"


def decode_events(messages: DataFrame, schema: T.StructType = EVENT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode each message body into the event's top-level fields.

    ``keep`` names envelope columns to carry along beside the event fields. The parsed text is
    generated, not projected, so that later filters on a field don't parse it again.
    """
    sent = messages.select(*keep, F.explode(sent_event(body_text(F.col("body")), schema)).alias("sent"))
    return sent.select(*keep, *typed_fields(F.col("sent"), schema))


def with_event_time(events: DataFrame) -> DataFrame:
    """Keep events whose time decoded."""
    return events.filter(F.col("eventTime").isNotNull())


def events_named(events: DataFrame, name: str = PURCHASE) -> DataFrame:
    """Case-sensitive filter on the event name."""
    return events.filter(F.col("eventName") == F.lit(name))


def within_reach(events: DataFrame, max_ahead_seconds: int | None) -> DataFrame:
    """Drop events timed more than ``max_ahead_seconds`` after their enqueue time.

    A millisecond epoch read as seconds lands tens of thousands of years ahead:
    one such row pushes a watermark past all real data and opens its own date
    partition. ``None`` keeps every row; ``events`` must carry ``enqueuedTime``
    otherwise.
    """
    if max_ahead_seconds is None:
        return events
    limit = F.unix_micros(F.col("enqueuedTime")) + F.lit(max_ahead_seconds * 1_000_000)
    return events.filter(F.unix_micros(F.col("eventTime")) <= limit)


def clean_events(messages: DataFrame, max_ahead_seconds: int | None = None) -> DataFrame:
    """Messages to the cleaned event table: decoded, timed, with a UTC ``eventDate``.

    With ``max_ahead_seconds`` set, events timed that far past their enqueue
    time are left out (see ``within_reach``); by default every timed event stays.
    """
    keep = () if max_ahead_seconds is None else ("enqueuedTime",)
    events = within_reach(with_event_time(decode_events(messages, keep=keep)), max_ahead_seconds).drop(*keep)
    return events.withColumn("eventDate", event_date(F.col("eventTime")))


def bound_lateness(events: DataFrame, delay: str = DELAY) -> DataFrame:
    """Event-time watermark: closes windows, evicts their state and drops rows for closed windows."""
    return events.withWatermark("eventTime", delay)


def _flat_window(df: DataFrame, *measures: str) -> DataFrame:
    return df.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *measures
    )


def event_counts(messages: DataFrame, size: str = WINDOW, delay: str = DELAY, decoded: bool = False,
                 max_ahead_seconds: int | None = None) -> DataFrame:
    """Events per tumbling event-time window under a watermark.

    On a stream in append mode each window appears once, after the watermark
    passes its end. Only ``eventTime`` is parsed from the JSON. ``max_ahead_seconds``
    optionally keeps implausibly future times from moving the watermark.
    """
    keep = () if max_ahead_seconds is None else ("enqueuedTime",)
    events = messages if decoded else decode_events(messages, EVENT_TIME_ONLY, keep=keep)
    counts = (
        bound_lateness(within_reach(with_event_time(events), max_ahead_seconds), delay)
        .groupBy(F.window("eventTime", size))
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    return _flat_window(counts, "event_count")


def bookings(messages: DataFrame, size: str = WINDOW, delay: str = DELAY, decoded: bool = False,
             max_ahead_seconds: int | None = None) -> DataFrame:
    """Purchase revenue per tumbling event-time window.

    The purchase filter comes before the watermark, so only purchases advance
    it: other event kinds never close a revenue window. Amounts are summed as
    exact cents and reported as double; a window of null amounts gives null.
    """
    keep = () if max_ahead_seconds is None else ("enqueuedTime",)
    events = messages if decoded else decode_events(messages, PURCHASE_FIELDS, keep=keep)
    purchases = within_reach(events_named(with_event_time(events)), max_ahead_seconds)
    sums = (
        bound_lateness(purchases, delay)
        .groupBy(F.window("eventTime", size))
        .agg(F.sum(money(F.col("eventParams.amount"))).alias("bookings"))
    )
    return _flat_window(sums, F.col("bookings").cast("double").alias("bookings"))


def _kpi_measures() -> tuple[Column, Column]:
    bought = F.when(F.col("eventName") == F.lit(PURCHASE), money(F.col("eventParams.amount")))
    return F.count(F.lit(1)).alias("event_count"), F.sum(bought).alias("bookings")


def live_kpi(messages: DataFrame, size: str = WINDOW) -> DataFrame:
    """Counts and bookings together for every window, open or closed."""
    events = with_event_time(decode_events(messages, PURCHASE_FIELDS))
    kpi = events.groupBy(F.window("eventTime", size)).agg(*_kpi_measures())
    return _flat_window(kpi, "event_count", F.col("bookings").cast("double").alias("bookings"))


def kpi_changes(messages: DataFrame, size: str = WINDOW, delay: str = DELAY, max_ahead_seconds: int = 86400) -> DataFrame:
    """Counts and bookings per window under a watermark, for streams in update mode.

    A window appears whenever it changes. Once the watermark has passed its end its state is
    released and later events of it are dropped. Times further than ``max_ahead_seconds`` past their enqueue time
    are ignored, so that a wrong clock closes no window. ``latest_event`` is the newest event time counted.
    """
    events = within_reach(with_event_time(decode_events(messages, PURCHASE_FIELDS, keep=("enqueuedTime",))), max_ahead_seconds)
    kpi = bound_lateness(events, delay).groupBy(F.window("eventTime", size)).agg(
        *_kpi_measures(), F.max("eventTime").alias("latest_event")
    )
    return _flat_window(kpi, "event_count", F.col("bookings").cast("double").alias("bookings"), "latest_event")


def kpi_view(changes: DataFrame, version: str, delay: str = DELAY) -> DataFrame:
    """The newest ``version`` of every changed window; ``closed`` ones get no more events.

    The latest event is looked up only for readers that use ``closed``.
    """
    newest = changes.groupBy("window_start", "window_end").agg(
        F.max_by(F.struct("event_count", "bookings"), version).alias("kpi"), F.max("latest_event").alias("latest_event")
    )
    final_until = newest.agg(F.max("latest_event").alias("latest")).select(F.col("latest") - F.expr(f"INTERVAL {delay}"))
    return newest.select("window_start", "window_end", "kpi.*", (F.col("window_end") <= final_until.scalar()).alias("closed"))


def unique_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Each message once, however often the broker delivered it; only ``columns`` are shuffled."""
    return messages.select("partition", "sequenceNumber", *columns).dropDuplicates(["partition", "sequenceNumber"])


def restated_kpi(messages: DataFrame, published: DataFrame, size: str = WINDOW, max_ahead_seconds: int = 86400) -> DataFrame:
    """KPIs of the full message log beside the published ones.

    Redelivered messages count once and none is too late. Every published window appears;
    ``changed`` tells whether its figures differ.
    """
    decoded = decode_events(messages, PURCHASE_FIELDS, keep=("partition", "sequenceNumber", "enqueuedTime"))
    events = unique_messages(within_reach(with_event_time(decoded), max_ahead_seconds), "eventName", "eventTime", "eventParams")
    kpi = _flat_window(
        events.groupBy(F.window("eventTime", size)).agg(*_kpi_measures()), "event_count", F.col("bookings").cast("double").alias("bookings")
    )
    before = published.select(
        "window_start", "window_end", F.col("event_count").alias("published_count"), F.col("bookings").alias("published_bookings")
    )
    both = kpi.join(before, ["window_start", "window_end"], "full").withColumn("event_count", F.coalesce("event_count", F.lit(0)))
    same = F.col("event_count").eqNullSafe(F.col("published_count")) & F.col("bookings").eqNullSafe(F.col("published_bookings"))
    return both.withColumn("changed", ~same)


def closed_windows(kpi: DataFrame, event_times: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """Batch equivalent of append mode: windows whose end is at or before max(time) - delay.

    ``event_times`` holds the ``eventTime`` values that advance the watermark.
    """
    latest = event_times.agg(F.max(F.unix_seconds(F.col("eventTime")))).first()[0]
    if latest is None:
        return kpi.filter(F.lit(False))
    return kpi.filter(F.unix_seconds(F.col("window_end")) <= F.lit(latest - delay_seconds))


PARSE_OUTCOMES = ("null_body", "empty_body", "not_an_event", "no_event_time", "ok")


def parse_outcome(body: Column, event: Column) -> Column:
    """What decoding made of one message: the first outcome that applies."""
    return (
        F.when(body.isNull(), "null_body")
        .when(F.octet_length(body) == 0, "empty_body")
        .when(
            event.isNull()
            | (
                event.getField("eventName").isNull()
                & event.getField("eventTime").isNull()
                & event.getField("eventParams").isNull()
            ),
            "not_an_event",
        )
        .when(event.getField("eventTime").isNull(), "no_event_time")
        .otherwise("ok")
    )


def parse_audit(messages: DataFrame) -> DataFrame:
    """Messages counted by parse outcome; all five outcomes appear, zero or not."""
    body = F.col("body")
    event = F.struct(*OUTCOME_FIELDS.names)
    outcomes = decode_events(messages, OUTCOME_FIELDS, keep=("body",)).select(parse_outcome(body, event).alias("outcome"))
    counts = outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("messages"))
    every = messages.sparkSession.range(len(PARSE_OUTCOMES)).select(
        F.element_at(F.array(*[F.lit(o) for o in PARSE_OUTCOMES]), F.col("id").cast("int") + 1).alias("outcome")
    )
    return every.join(F.broadcast(counts), "outcome", "left").select(
        "outcome", F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages")
    )


def bundle_revenue(messages: DataFrame) -> DataFrame:
    """Purchases per bundle: count, list-price revenue and client-reported amount."""
    # Only the fields the report reads; the bundle is not part of the stored event schema.
    schema = T.StructType(
        [
            T.StructField("eventName", T.StringType()),
            T.StructField("eventTime", T.TimestampType()),
            T.StructField(
                "eventParams",
                T.StructType([T.StructField("bundleId", T.StringType()), T.StructField("amount", T.DoubleType())]),
            ),
        ]
    )
    purchases = events_named(with_event_time(decode_events(messages, schema)))
    return purchases.groupBy(F.col("eventParams.bundleId").alias("bundleId")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(bundle_price(F.col("eventParams.bundleId"))).cast("double").alias("list_revenue"),
        F.sum(money(F.col("eventParams.amount"))).cast("double").alias("reported_amount"),
    )


def daily_active_devices(events: DataFrame) -> DataFrame:
    """Distinct devices and events per UTC day and platform, from cleaned events.

    Counting distinct devices dedupes (day, platform, device) with a map-side
    partial aggregate first, so a device sending a large share of all events
    adds one row per task, not all its events, to the shuffle.
    """
    return events.groupBy("eventDate", F.col("eventParams.platform").alias("platform")).agg(
        F.count_distinct(F.col("eventParams.device_id")).alias("devices"),
        F.count(F.lit(1)).alias("events"),
    )


def device_retention(events: DataFrame) -> DataFrame:
    """Day-1 and day-7 retention of each daily cohort of new devices, per platform.

    A device's cohort is the UTC day and platform of its first event (earliest
    time; the smallest platform name on a tie). Both inputs of the join are one
    row per device or per device and day, built with partial aggregation, so a
    device that sends a large share of all events is reduced to a handful of
    rows before any shuffle.
    """
    device = F.col("eventParams.device_id")
    with_device = events.filter(device.isNotNull()).select(
        device.alias("device_id"), "eventDate", "eventTime", F.col("eventParams.platform").alias("platform")
    )
    first = with_device.groupBy("device_id").agg(
        F.min(F.struct("eventTime", "platform", "eventDate")).alias("_first")
    ).select("device_id", F.col("_first.eventDate").alias("cohort_date"), F.col("_first.platform").alias("platform"))
    days = with_device.select("device_id", "eventDate").distinct()
    joined = first.join(days, "device_id").withColumn("_age", F.datediff("eventDate", "cohort_date"))
    per_device = joined.groupBy("device_id", "cohort_date", "platform").agg(
        F.max((F.col("_age") == 1).cast("int")).alias("_d1"), F.max((F.col("_age") == 7).cast("int")).alias("_d7")
    )
    return per_device.groupBy("cohort_date", "platform").agg(
        F.count(F.lit(1)).alias("devices"),
        F.sum("_d1").cast("bigint").alias("day1_devices"),
        F.sum("_d7").cast("bigint").alias("day7_devices"),
    )


def device_sessions(events: DataFrame, gap: str = "30 minutes", slice_seconds: int = 21_600) -> DataFrame:
    """Play sessions per device: events at most ``gap`` apart in event time form one session.

    A session runs from its first event to its last event plus the gap (a gap
    of exactly ``gap`` keeps the session open). Sessions are built per device and
    slice of time, so the events of a busy device are merged in many tasks; then
    the few sessions of neighbouring slices are joined where one reaches into the next.
    """
    device = F.col("eventParams.device_id")
    part = F.floor(F.unix_seconds("eventTime") / slice_seconds)
    pieces = events.filter(device.isNotNull()).groupBy(
        device.alias("device_id"), part.alias("slice"), F.session_window("eventTime", gap).alias("session")
    ).agg(F.count(F.lit(1)).alias("events")).select("device_id", "session.start", "session.end", "events")
    in_order = Window.partitionBy("device_id").orderBy("start")
    begins = F.coalesce(F.col("start") > F.lag("end").over(in_order), F.lit(True))
    numbered = pieces.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(in_order))
    return numbered.groupBy("device_id", "session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("events").alias("events")
    ).drop("session")


#: Different scores of a game that are ranked together in one task, at most.
SCORES_TOGETHER = 1000


def leaderboard(messages: DataFrame) -> DataFrame:
    """Every device's total score in each game, and its rank: 1 plus the devices with a higher score.

    Devices are counted per score first. These counts are added up over ranges of scores and
    then inside each range, so even a game that everyone plays isn't ranked in one task.
    """
    decoded = with_event_time(decode_events(messages, SCORE_FIELDS, keep=("partition", "sequenceNumber")))
    scored = unique_messages(events_named(decoded, "scoreAdjustment"), "eventParams").select(
        F.trim("eventParams.game_keyword").alias("game"), "eventParams.device_id", "eventParams.scoreAdjustment"
    ).dropna()
    totals = scored.groupBy("game", "device_id").agg(F.sum("scoreAdjustment").alias("score"))
    span = F.floor(F.col("score") / SCORES_TOGETHER).alias("span")
    counts = totals.groupBy("game", "score").agg(F.count(F.lit(1)).alias("devices")).select("*", span)
    higher_spans = Window.partitionBy("game").orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = counts.groupBy("game", "span").agg(F.sum("devices").alias("own")).select(
        "game", "span", F.coalesce(F.sum("own").over(higher_spans), F.lit(0)).alias("above")
    )
    higher = Window.partitionBy("game", "span").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn("within", F.coalesce(F.sum("devices").over(higher), F.lit(0))).join(spans, ["game", "span"])
    ranks = ranks.select("game", "score", (F.col("above") + F.col("within") + 1).alias("rank"))
    return totals.join(ranks, ["game", "score"]).select("game", "device_id", "score", "rank")


def install_cohorts(messages: DataFrame, max_ahead_seconds: int = 86400) -> DataFrame:
    """Devices, payers and revenue by UTC date of install; one row without a date for devices that never installed.

    Events are added up per device and date before anything is joined, so a device that sends a
    large share of all events is a few rows. Redelivered messages count once.
    """
    decoded = decode_events(messages, INSTALL_FIELDS, keep=("partition", "sequenceNumber", "enqueuedTime"))
    timed = within_reach(with_event_time(decoded), max_ahead_seconds).where("eventParams.device_id is not null")
    events = unique_messages(timed, "eventName", "eventTime", "eventParams")
    bought = F.col("eventName") == PURCHASE
    days = events.groupBy(F.col("eventParams.device_id").alias("device_id"), event_date(F.col("eventTime")).alias("date")).agg(
        F.max(F.col("eventName") == "installEvent").alias("installed"), F.max(bought).alias("paid"),
        F.coalesce(F.sum(F.when(bought, money(F.col("eventParams.amount")))), F.lit(0)).alias("revenue"),
    )
    installed = F.min(F.when(F.col("installed"), F.col("date"))).over(Window.partitionBy("device_id"))
    age = F.datediff("date", "install_date")
    devices = days.withColumn("install_date", installed).groupBy("device_id", "install_date").agg(
        F.max("paid").alias("paid"), F.sum("revenue").alias("total"), F.sum(F.when(age == 0, F.col("revenue")).when(age.isNotNull(), 0)).alias("first_day"),
        F.sum(F.when(age.between(0, 6), F.col("revenue")).when(age.isNotNull(), 0)).alias("first_week"),
    )
    return devices.groupBy("install_date").agg(
        F.count(F.lit(1)).alias("devices"), F.count_if("paid").alias("payers"),
        *(F.sum(c).cast("double").alias(f"{c}_revenue") for c in ("first_day", "first_week", "total")),
    )


def republish(events: DataFrame) -> DataFrame:
    """Decoded events back to wire messages, keyed by device for the broker."""
    return events.select(
        encode_event(F.col("eventName"), F.col("eventTime"), F.col("eventParams")).alias("body"),
        F.col("eventParams.device_id").alias("partitionKey"),
    )


def late_events(
    messages: DataFrame,
    delay_seconds: int = 600,
    size_seconds: int = 300,
    max_ahead_seconds: int = 86400,
    buckets: int | None = None,
    rows_per_bucket: int = 5_000_000,
) -> DataFrame:
    """Events a watermark would drop if messages arrived one by one in broker order.

    Arrival order is (enqueuedTime, partition, sequenceNumber). The watermark
    before a message is the largest valid event time among strictly earlier
    messages minus the delay; a time more than ``max_ahead_seconds`` past its own
    enqueue time is invalid and ignored.

    A global running maximum is a prefix scan. It is split so no task holds more
    than a slice: arrival times are cut into ranges of near-equal row counts
    (quantiles), each range's maximum is prefixed over the small table of
    ranges, and the running maximum inside a range is a window on that range
    only. Unless ``buckets`` is given, the number of ranges grows with the input
    (about ``rows_per_bucket`` rows each, at least 64, at most 20,000), and the
    quantile error shrinks with it.
    """
    from pyspark.ml.feature import QuantileDiscretizer

    events = decode_events(
        messages, EVENT_TIME_ONLY, keep=("partition", "sequenceNumber", "enqueuedTime")
    )
    valid = F.col("eventTime").isNotNull() & (
        F.unix_micros(F.col("eventTime"))
        <= F.unix_micros(F.col("enqueuedTime")) + F.lit(max_ahead_seconds * 1_000_000)
    )
    events = events.withColumn("valid_time", F.when(valid, F.unix_micros(F.col("eventTime")))).withColumn(
        "arrival", F.unix_micros(F.col("enqueuedTime")).cast("double")
    )
    if buckets is None:
        buckets = min(20_000, max(64, -(-messages.count() // rows_per_bucket)))
    buckets = max(2, buckets)
    bucketizer = QuantileDiscretizer(
        numBuckets=buckets, inputCol="arrival", outputCol="bucket", relativeError=min(0.001, 0.1 / buckets),
        handleInvalid="keep",
    ).fit(events.select("arrival"))
    events = bucketizer.transform(events)

    per_bucket = events.groupBy("bucket").agg(F.max("valid_time").alias("bucket_max"))
    before_bucket = per_bucket.select(
        "bucket",
        F.max("bucket_max").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)).alias(
            "before_bucket"
        ),
    )
    order = ["enqueuedTime", "partition", "sequenceNumber"]
    in_bucket = Window.partitionBy("bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # Rows with an equal arrival key are not earlier than each other: the first of
    # them sees only strictly earlier rows, and the running max never falls, so the
    # smallest prefix inside a tie group is the one to keep.
    # "Nothing earlier" is kept as a floor value rather than null, so that min()
    # does not skip it.
    ties = Window.partitionBy("bucket", *order)
    floor = F.lit(-(2**63))
    scanned = (
        events.withColumn("prefix", F.coalesce(F.max("valid_time").over(in_bucket), floor))
        .withColumn("prefix", F.min("prefix").over(ties))
        .withColumn("prefix", F.when(F.col("prefix") != floor, F.col("prefix")))
    )
    # One row per bucket: the number of buckets bounds the broadcast side.
    joined = scanned.join(F.broadcast(before_bucket), "bucket")
    earlier = F.greatest(F.col("prefix"), F.col("before_bucket"))
    watermark = earlier - F.lit(delay_seconds * 1_000_000)
    end = F.unix_micros(window_end(F.col("eventTime"), size_seconds))
    return joined.filter(F.col("valid_time").isNotNull() & watermark.isNotNull() & (end <= watermark)).select(
        "partition",
        "sequenceNumber",
        "enqueuedTime",
        "eventTime",
        F.timestamp_micros(watermark).alias("watermark"),
    )
