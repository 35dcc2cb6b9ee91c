"""Fixed schemas of the message envelope and of a game event."""

from __future__ import annotations

from pyspark.sql import types as T

# Broker envelope: only ``body`` carries the event; the rest is transport metadata.
ENVELOPE = T.StructType(
    [
        T.StructField("body", T.BinaryType()),
        T.StructField("partition", T.StringType()),
        T.StructField("offset", T.StringType()),
        T.StructField("sequenceNumber", T.LongType()),
        T.StructField("enqueuedTime", T.TimestampType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("partitionKey", T.StringType()),
        T.StructField(
            "properties",
            T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]),
        ),
    ]
)

# Parameters of a game event as the clients send them.
EVENT_PARAMS = T.StructType(
    [
        T.StructField("game_keyword", T.StringType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("scoreAdjustment", T.IntegerType()),
        T.StructField("platform", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("client_event_time", T.TimestampType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

EVENT = T.StructType(
    [
        T.StructField("eventName", T.StringType()),
        T.StructField("eventTime", T.TimestampType()),
        T.StructField("eventParams", EVENT_PARAMS),
    ]
)

# Only what the windowed KPIs read, so the JSON parser skips everything else.
EVENT_TIME_ONLY = T.StructType([T.StructField("eventTime", T.TimestampType())])
PURCHASE_FIELDS = T.StructType(
    [
        T.StructField("eventName", T.StringType()),
        T.StructField("eventTime", T.TimestampType()),
        T.StructField("eventParams", T.StructType([T.StructField("amount", T.DoubleType())])),
    ]
)



def _params(*names: str) -> T.StructType:
    """An event with only the named parameters."""
    return T.StructType([EVENT["eventName"], EVENT["eventTime"], T.StructField("eventParams", T.StructType([EVENT_PARAMS[n] for n in names]))])


SCORE_FIELDS = _params("game_keyword", "device_id", "scoreAdjustment")
INSTALL_FIELDS = _params("device_id", "amount")

# For telling outcomes apart: whether eventParams is an object does not depend on
# which of its fields are parsed, so one field is enough.
OUTCOME_FIELDS = T.StructType(
    [
        T.StructField("eventName", T.StringType()),
        T.StructField("eventTime", T.TimestampType()),
        T.StructField("eventParams", T.StructType([T.StructField("device_id", T.StringType())])),
    ]
)


def event_schema(*extra_params: T.StructField) -> T.StructType:
    """The event schema with ``eventParams`` widened by ``extra_params``."""
    params = T.StructType(list(EVENT_PARAMS.fields) + list(extra_params))
    return T.StructType([EVENT["eventName"], EVENT["eventTime"], T.StructField("eventParams", params)])


# Columns of the cleaned event table: the event plus its UTC calendar date.
CLEAN_EVENT = T.StructType(list(EVENT.fields) + [T.StructField("eventDate", T.DateType())])
