"""Game-event jobs over a folder holding the ``game_messages`` table.

Each job takes ``(spark, root)`` and returns a DataFrame. The streaming jobs
really stream: they read the messages with the file stream source, write their
sinks with a checkpoint under ``spark.checkpoint.dir``, and return the sink read
back once the available data is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.events import (
    bookings,
    bundle_revenue,
    clean_events,
    closed_windows,
    daily_active_devices,
    device_retention,
    device_sessions,
    decode_events,
    install_cohorts,
    late_events,
    leaderboard,
    parse_audit,
    republish,
    with_event_time,
)
from quarry.operators.fields import schema_drift
from quarry.schemas import CLEAN_EVENT, PURCHASE_FIELDS
from quarry.session import read_table, table_path, work_dir
from quarry.sources.messages import message_stream, publish_events
from quarry.streaming.kpi import (
    read_sink,
    run_once,
    start_bookings,
    start_counts,
    start_ingest,
    start_kpi_pipeline,
    start_live_kpi,
    stop_all,
)

MESSAGES = "game_messages"


def _stream(spark: SparkSession, root: str) -> DataFrame:
    return message_stream(spark, table_path(root, MESSAGES))


def game_event_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream messages into the ``incoming_events`` table and return its rows."""
    work = work_dir(spark, "incoming_events")
    sink = f"{work}/incoming_events"
    run_once(start_ingest(_stream(spark, root), sink, f"{work}/_checkpoints/incoming_events"))
    return read_sink(spark, sink, CLEAN_EVENT)


def game_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream closed five-minute event counts into ``incoming_events_counts``."""
    work = work_dir(spark, "incoming_events_counts")
    sink = f"{work}/incoming_events_counts"
    run_once(start_counts(_stream(spark, root), sink, f"{work}/_checkpoints/incoming_events_counts"))
    return read_sink(spark, sink)


def game_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Stream closed five-minute purchase revenue into ``incoming_events_bookings``."""
    work = work_dir(spark, "incoming_events_bookings")
    sink = f"{work}/incoming_events_bookings"
    run_once(start_bookings(_stream(spark, root), sink, f"{work}/_checkpoints/incoming_events_bookings"))
    return read_sink(spark, sink)


def game_live_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Complete-mode view of counts and bookings for every window, open or closed."""
    work = work_dir(spark, "live_kpi")
    sink = f"{work}/live_kpi"
    run_once(start_live_kpi(_stream(spark, root), f"{work}/_checkpoints/live_kpi", sink=sink))
    return spark.read.parquet(sink)


def game_kpi_restart(spark: SparkSession, root: str) -> DataFrame:
    """Run ingest, counts and bookings side by side, stop all, restart, and count each sink.

    The second run resumes from the checkpoints and finds nothing new, so each
    sink holds exactly what a single run writes.
    """
    work = work_dir(spark, "kpi_restart")
    for _ in range(2):
        queries = start_kpi_pipeline(lambda: _stream(spark, root), work)
        try:
            for query in queries.values():
                run_once(query)
        finally:
            stop_all(list(queries.values()))
    counts = [
        read_sink(spark, f"{work}/{name}").select(F.lit(name).alias("sink"), F.count(F.lit(1)).alias("row_count"))
        for name in queries
    ]
    result = counts[0]
    for other in counts[1:]:
        result = result.unionByName(other)
    return result


def event_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Messages counted by what decoding made of them."""
    return parse_audit(read_table(spark, root, MESSAGES))


def device_activity(spark: SparkSession, root: str) -> DataFrame:
    """Daily active devices and events per platform."""
    return daily_active_devices(clean_events(read_table(spark, root, MESSAGES)))


def device_retention_report(spark: SparkSession, root: str) -> DataFrame:
    """Day-1 and day-7 retention of new devices by first day and platform."""
    return device_retention(clean_events(read_table(spark, root, MESSAGES)))


def device_sessions_report(spark: SparkSession, root: str) -> DataFrame:
    """Play sessions per device, split where event time jumps by more than 30 minutes."""
    return device_sessions(clean_events(read_table(spark, root, MESSAGES)))


def bundle_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """List-price revenue against reported amounts, per bundle."""
    return bundle_revenue(read_table(spark, root, MESSAGES))


def late_event_audit(spark: SparkSession, root: str) -> DataFrame:
    """Events a ten-minute watermark would drop under one-by-one broker-order arrival."""
    return late_events(read_table(spark, root, MESSAGES))


def event_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Every field that game clients send, by JSON type, and whether the event schema reads it."""
    return schema_drift(read_table(spark, root, MESSAGES))


def event_republish(spark: SparkSession, root: str) -> DataFrame:
    """Re-encode the ingested events as wire messages and write them to a message folder."""
    events = clean_events(read_table(spark, root, MESSAGES))
    out = f"{work_dir(spark, 'republish')}/messages"
    publish_events(republish(events), out, fmt="json")
    return spark.read.schema("body string, partitionKey string").json(out)


def game_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Every player's total score and rank in each game."""
    return leaderboard(read_table(spark, root, MESSAGES))


def install_cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    """What the installs of each day bring on their first day, in their first week and in total."""
    return install_cohorts(read_table(spark, root, MESSAGES))


def bookings_batch(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the bookings stream: the windows append mode emits after one batch."""
    events = with_event_time(decode_events(read_table(spark, root, MESSAGES), PURCHASE_FIELDS))
    purchases = events.filter(F.col("eventName") == "purchaseEvent").cache()
    return closed_windows(bookings(purchases, decoded=True), purchases)


# DuckDB: decode each body the way the event schema does. Integers in time
# fields are epoch seconds, ISO strings parse, anything else is null.
DECODED_MESSAGES_SQL = """
WITH raw AS (
  SELECT *, CASE WHEN body IS NOT NULL AND octet_length(body) > 0 THEN try(decode(body)) END AS txt
  FROM game_messages
), js AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
                 THEN txt::JSON END AS j
  FROM raw
), decoded AS (
  SELECT *,
    CASE WHEN json_type(j, '$.eventName') = 'VARCHAR' THEN j ->> '$.eventName' END AS eventName,
    CASE WHEN json_type(j, '$.eventTime') IN ('BIGINT', 'UBIGINT')
           THEN make_timestamp(CAST(j ->> '$.eventTime' AS BIGINT) * 1000000)
         WHEN json_type(j, '$.eventTime') = 'VARCHAR'
           THEN CAST(TRY_CAST(j ->> '$.eventTime' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
    END AS eventTime,
    CASE WHEN json_type(j, '$.eventParams.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           THEN CAST(j ->> '$.eventParams.amount' AS DOUBLE) END AS amount,
    CASE WHEN json_type(j, '$.eventParams.bundleId') = 'VARCHAR'
           THEN j ->> '$.eventParams.bundleId' END AS bundleId
  FROM js
)
"""

EVENT_COUNTS_SQL = DECODED_MESSAGES_SQL + """
, timed AS (SELECT eventTime FROM decoded WHERE eventTime IS NOT NULL)
SELECT time_bucket(INTERVAL 5 MINUTE, eventTime) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, eventTime) + INTERVAL 5 MINUTE AS window_end,
       CAST(count(*) AS BIGINT) AS event_count
FROM timed
GROUP BY 1, 2
HAVING time_bucket(INTERVAL 5 MINUTE, eventTime) + INTERVAL 5 MINUTE
       <= (SELECT max(eventTime) FROM timed) - INTERVAL 10 MINUTE
"""

BOOKINGS_SQL = DECODED_MESSAGES_SQL + """
, purchases AS (SELECT eventTime, amount FROM decoded
                WHERE eventTime IS NOT NULL AND eventName = 'purchaseEvent')
SELECT time_bucket(INTERVAL 5 MINUTE, eventTime) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, eventTime) + INTERVAL 5 MINUTE AS window_end,
       CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS bookings
FROM purchases
GROUP BY 1, 2
HAVING time_bucket(INTERVAL 5 MINUTE, eventTime) + INTERVAL 5 MINUTE
       <= (SELECT max(eventTime) FROM purchases) - INTERVAL 10 MINUTE
"""

LIVE_KPI_SQL = DECODED_MESSAGES_SQL + """
SELECT time_bucket(INTERVAL 5 MINUTE, eventTime) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, eventTime) + INTERVAL 5 MINUTE AS window_end,
       CAST(count(*) AS BIGINT) AS event_count,
       CAST(sum(CASE WHEN eventName = 'purchaseEvent' THEN CAST(amount AS DECIMAL(18, 2)) END) AS DOUBLE)
         AS bookings
FROM decoded
WHERE eventTime IS NOT NULL
GROUP BY 1, 2
"""

PARSE_AUDIT_SQL = DECODED_MESSAGES_SQL + """
, outcomes AS (
  SELECT CASE WHEN body IS NULL THEN 'null_body'
              WHEN octet_length(body) = 0 THEN 'empty_body'
              WHEN j IS NULL OR (eventName IS NULL AND eventTime IS NULL
                                 AND (json_type(j, '$.eventParams') IS NULL
                                      OR json_type(j, '$.eventParams') <> 'OBJECT')) THEN 'not_an_event'
              WHEN eventTime IS NULL THEN 'no_event_time'
              ELSE 'ok' END AS outcome
  FROM decoded
), every(outcome) AS (
  VALUES ('null_body'), ('empty_body'), ('not_an_event'), ('no_event_time'), ('ok')
)
SELECT every.outcome, CAST(count(outcomes.outcome) AS BIGINT) AS messages
FROM every LEFT JOIN outcomes USING (outcome)
GROUP BY every.outcome
"""

BUNDLE_REVENUE_SQL = DECODED_MESSAGES_SQL + """
SELECT bundleId,
       CAST(count(*) AS BIGINT) AS purchases,
       CAST(sum(CASE bundleId WHEN 'cheap' THEN 0.99 WHEN 'mid' THEN 9.99 WHEN 'expensive' THEN 19.99 END
                ::DECIMAL(18, 2)) AS DOUBLE) AS list_revenue,
       CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS reported_amount
FROM decoded
WHERE eventTime IS NOT NULL AND eventName = 'purchaseEvent'
GROUP BY bundleId
"""

LATE_EVENTS_SQL = DECODED_MESSAGES_SQL + """
, timed AS (
  SELECT partition, sequenceNumber, CAST(enqueuedTime AT TIME ZONE 'UTC' AS TIMESTAMP) AS enq, eventTime,
         CASE WHEN eventTime IS NOT NULL AND eventTime <= CAST(enqueuedTime AT TIME ZONE 'UTC' AS TIMESTAMP)
                   + INTERVAL 1 DAY THEN eventTime END AS valid_time
  FROM decoded
), keys AS (
  SELECT enq, partition, sequenceNumber, max(valid_time) AS key_max FROM timed GROUP BY ALL
), prefixed AS (
  SELECT enq, partition, sequenceNumber,
         max(key_max) OVER (ORDER BY enq, partition, sequenceNumber
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS watermark
  FROM keys
)
SELECT t.partition, t.sequenceNumber, t.enq AS enqueuedTime, t.eventTime, p.watermark
FROM timed t JOIN prefixed p USING (enq, partition, sequenceNumber)
WHERE t.valid_time IS NOT NULL AND p.watermark IS NOT NULL
  AND time_bucket(INTERVAL 5 MINUTE, t.valid_time) + INTERVAL 5 MINUTE <= p.watermark
"""

KPI_RESTART_SQL = f"""
SELECT 'incoming_events' AS sink, CAST(count(*) AS BIGINT) AS row_count
FROM ({DECODED_MESSAGES_SQL} SELECT * FROM decoded WHERE eventTime IS NOT NULL)
UNION ALL
SELECT 'incoming_events_counts', CAST(count(*) AS BIGINT) FROM ({EVENT_COUNTS_SQL})
UNION ALL
SELECT 'incoming_events_bookings', CAST(count(*) AS BIGINT) FROM ({BOOKINGS_SQL})
"""

EVENT_PARAMS_SQL = DECODED_MESSAGES_SQL + """
, params AS (
  SELECT eventName, eventTime,
    CASE WHEN json_type(j, '$.eventParams') = 'OBJECT' THEN struct_pack(
      game_keyword := j ->> '$.eventParams.game_keyword',
      app_name := j ->> '$.eventParams.app_name',
      scoreAdjustment := CASE WHEN json_type(j, '$.eventParams.scoreAdjustment') IN ('BIGINT', 'UBIGINT')
                              THEN TRY_CAST(j ->> '$.eventParams.scoreAdjustment' AS INTEGER) END,
      platform := j ->> '$.eventParams.platform',
      app_version := j ->> '$.eventParams.app_version',
      device_id := j ->> '$.eventParams.device_id',
      client_event_time := CASE WHEN json_type(j, '$.eventParams.client_event_time') IN ('BIGINT', 'UBIGINT')
                                  THEN make_timestamp(CAST(j ->> '$.eventParams.client_event_time' AS BIGINT)
                                                      * 1000000)
                                WHEN json_type(j, '$.eventParams.client_event_time') = 'VARCHAR'
                                  THEN CAST(TRY_CAST(j ->> '$.eventParams.client_event_time' AS TIMESTAMPTZ)
                                            AT TIME ZONE 'UTC' AS TIMESTAMP) END,
      amount := amount) END AS eventParams
  FROM decoded
  WHERE eventTime IS NOT NULL
)
"""

INGEST_SQL = EVENT_PARAMS_SQL + """
SELECT eventName, eventTime, eventParams, CAST(eventTime AS DATE) AS eventDate FROM params
"""

DEVICE_ACTIVITY_SQL = EVENT_PARAMS_SQL + """
SELECT CAST(eventTime AS DATE) AS eventDate, eventParams.platform AS platform,
       CAST(count(DISTINCT eventParams.device_id) AS BIGINT) AS devices, CAST(count(*) AS BIGINT) AS events
FROM params GROUP BY 1, 2
"""

DEVICE_RETENTION_SQL = EVENT_PARAMS_SQL + """
, dev AS (
  SELECT eventParams.device_id AS device_id, CAST(eventTime AS DATE) AS eventDate, eventTime,
         eventParams.platform AS platform
  FROM params WHERE eventParams.device_id IS NOT NULL
), first AS (
  SELECT device_id, arg_min(eventDate, (eventTime, platform)) AS cohort_date,
         arg_min(platform, (eventTime, platform)) AS platform
  FROM dev GROUP BY device_id
), days AS (SELECT DISTINCT device_id, eventDate FROM dev),
per_device AS (
  SELECT f.device_id, f.cohort_date, f.platform,
         max(CASE WHEN d.eventDate - f.cohort_date = 1 THEN 1 ELSE 0 END) AS d1,
         max(CASE WHEN d.eventDate - f.cohort_date = 7 THEN 1 ELSE 0 END) AS d7
  FROM first f JOIN days d USING (device_id)
  GROUP BY f.device_id, f.cohort_date, f.platform
)
SELECT cohort_date, platform, CAST(count(*) AS BIGINT) AS devices, CAST(sum(d1) AS BIGINT) AS day1_devices,
       CAST(sum(d7) AS BIGINT) AS day7_devices
FROM per_device GROUP BY cohort_date, platform
"""

DEVICE_SESSIONS_SQL = EVENT_PARAMS_SQL + """
, dev AS (
  SELECT eventParams.device_id AS device_id, eventTime FROM params WHERE eventParams.device_id IS NOT NULL
), marked AS (
  SELECT device_id, eventTime,
         CASE WHEN lag(eventTime) OVER w IS NULL
                   OR eventTime > lag(eventTime) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM dev WINDOW w AS (PARTITION BY device_id ORDER BY eventTime)
), numbered AS (
  SELECT device_id, eventTime,
         sum(starts) OVER (PARTITION BY device_id ORDER BY eventTime ROWS UNBOUNDED PRECEDING) AS session_no
  FROM marked
)
SELECT device_id, min(eventTime) AS session_start, max(eventTime) + INTERVAL 30 MINUTE AS session_end,
       CAST(count(*) AS BIGINT) AS events
FROM numbered GROUP BY device_id, session_no
"""

LEADERBOARD_SQL = EVENT_PARAMS_SQL.replace("SELECT eventName, eventTime,", "SELECT partition, sequenceNumber, eventName, eventTime,") + """
, once AS (SELECT DISTINCT ON (partition, sequenceNumber) * FROM params),
scores AS (
  SELECT trim(eventParams.game_keyword, ' ') AS game, eventParams.device_id AS device_id,
         CAST(sum(eventParams.scoreAdjustment) AS BIGINT) AS score
  FROM once
  WHERE eventName = 'scoreAdjustment' AND eventParams.device_id IS NOT NULL AND eventParams.game_keyword IS NOT NULL
    AND eventParams.scoreAdjustment IS NOT NULL
  GROUP BY 1, 2
)
SELECT *, rank() OVER (PARTITION BY game ORDER BY score DESC) AS rank FROM scores
"""

INSTALL_COHORTS_SQL = EVENT_PARAMS_SQL.replace(
    "SELECT eventName, eventTime,", "SELECT partition, sequenceNumber, enqueuedTime, eventName, eventTime,"
) + """
, once AS (
  SELECT DISTINCT ON (partition, sequenceNumber) eventName, CAST(eventTime AS DATE) AS day, eventParams.device_id AS device_id,
         CAST(eventParams.amount AS DECIMAL(18, 2)) AS amount
  FROM params
  WHERE eventParams.device_id IS NOT NULL AND eventTime <= CAST(enqueuedTime AT TIME ZONE 'UTC' AS TIMESTAMP) + INTERVAL 1 DAY
), installs AS (
  SELECT device_id, min(CASE WHEN eventName = 'installEvent' THEN day END) AS install_date,
         bool_or(eventName = 'purchaseEvent') AS paid
  FROM once GROUP BY device_id
), bought AS (SELECT device_id, day, amount FROM once WHERE eventName = 'purchaseEvent'),
revenue AS (
  SELECT install_date, sum(CASE WHEN day = install_date THEN amount END) AS first_day,
         sum(CASE WHEN day BETWEEN install_date AND install_date + 6 THEN amount END) AS first_week, sum(amount) AS total
  FROM installs LEFT JOIN bought USING (device_id) GROUP BY install_date
), sizes AS (
  SELECT install_date, CAST(count(*) AS BIGINT) AS devices, CAST(count(*) FILTER (WHERE paid) AS BIGINT) AS payers
  FROM installs GROUP BY install_date
)
SELECT s.install_date, devices, payers,
       CASE WHEN s.install_date IS NOT NULL THEN CAST(coalesce(first_day, 0) AS DOUBLE) END AS first_day_revenue,
       CASE WHEN s.install_date IS NOT NULL THEN CAST(coalesce(first_week, 0) AS DOUBLE) END AS first_week_revenue,
       CAST(coalesce(total, 0) AS DOUBLE) AS total_revenue
FROM sizes s JOIN revenue r ON s.install_date IS NOT DISTINCT FROM r.install_date
"""
