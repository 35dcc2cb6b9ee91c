"""Column functions for the game-event wire format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.schemas import EVENT

# List price of each purchasable bundle, in dollars, as the game clients sell them.
BUNDLE_PRICES = {"cheap": "0.99", "mid": "9.99", "expensive": "19.99"}

MONEY = T.DecimalType(18, 2)

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def body_text(body: Column) -> Column:
    """Message body (binary) as UTF-8 text."""
    return body.cast("string")


def parse_event(text: Column, schema: T.StructType = EVENT) -> Column:
    """JSON text to an event struct.

    Permissive: junk gives a struct of nulls, a mistyped field is null on its own,
    unknown fields are ignored. JSON integers in timestamp fields are epoch
    seconds; ISO-8601 strings with a date parse; fractional or quoted numbers, and integers
    too large for a timestamp, give null. Text that isn't one JSON object from end to end is junk;
    of a repeated field, the last value counts. The text is parsed once, however many fields are read.
    """
    typed = F.transform(sent_event(text, schema), lambda sent: F.struct(*typed_fields(sent, schema)))
    return F.when(F.trim(text) != "", F.get(typed, 0))


def sent_event(text: Column, schema: T.StructType = EVENT) -> Column:
    """The text's event, alone in an array, with fields that keep the JSON type that was sent; null for junk.

    It is taken out of the parsed text here, once, as otherwise every field would do so again.
    """
    # In an array, whatever follows the object breaks the syntax instead of being skipped.
    whole = F.when(text.rlike(r"\}\s*$"), F.concat(F.lit("["), text, F.lit("]")))
    parsed = F.from_json(whole, T.ArrayType(_untyped(schema)), JSON_OPTIONS)
    return F.transform(F.array(parsed), lambda events: F.when(F.size(events) == 1, F.get(events, 0)))


def typed_fields(sent: Column, schema: T.StructType = EVENT) -> list[Column]:
    """The fields of an event from ``sent_event``; null where the JSON type isn't the column's."""
    return _typed(sent, schema)


def _untyped(schema: T.StructType) -> T.StructType:
    """The same fields, each as a variant, which keeps the JSON type that was sent."""
    return T.StructType([
        T.StructField(f.name, _untyped(f.dataType) if isinstance(f.dataType, T.StructType) else T.VariantType()) for f in schema
    ])


def _typed(sent: Column, schema: T.StructType) -> list[Column]:
    fields = []
    for field in schema:
        value, kind = sent.getField(field.name), F.schema_of_variant(sent.getField(field.name))
        if isinstance(field.dataType, T.StructType):
            value = F.when(value.isNotNull(), F.struct(*_typed(value, field.dataType)))
        elif isinstance(field.dataType, T.StringType):
            value = F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
        elif isinstance(field.dataType, T.TimestampType):
            written = F.try_variant_get(value, "$", "string")
            # An integer is taken as epoch seconds, and is null when no timestamp can hold it.
            value = F.when(kind == "BIGINT", F.try_variant_get(value, "$", "timestamp")).when(
                (kind == "STRING") & written.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}"), written.try_cast("timestamp")
            )
        else:
            numeric = kind == "BIGINT" if isinstance(field.dataType, T.IntegralType) else kind.rlike("^(BIGINT|DECIMAL|DOUBLE)")
            value = F.when(numeric, F.try_variant_get(value, "$", field.dataType.simpleString()))
        fields.append(value.alias(field.name))
    return fields


def event_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def window_end(ts: Column, size_seconds: int = 300) -> Column:
    """End of the epoch-aligned, half-open tumbling window holding ``ts``."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(size_seconds)) + F.lit(size_seconds))


def money(amount: Column) -> Column:
    """A double amount as an exact cent value, so sums do not depend on row order.

    An amount too large for the type is null, as a missing one is; it must not stop a stream.
    """
    return amount.try_cast(MONEY)


def bundle_price(bundle: Column, prices: dict[str, str] | None = None) -> Column:
    """List price of a bundle, exact to the cent; null for an unknown bundle."""
    prices = BUNDLE_PRICES if prices is None else prices
    pairs = []
    for name, price in prices.items():
        pairs += [F.lit(name), F.lit(price).cast(MONEY)]
    return F.try_element_at(F.create_map(*pairs), bundle)


def encode_event(name: Column, ts: Column, params: Column, params_schema: T.StructType | None = None) -> Column:
    """An event as JSON text in the client wire format.

    Times become whole epoch seconds (JSON integers) and null fields are left out,
    so that ``parse_event`` gives the same event back.
    """
    params_schema = params_schema or EVENT["eventParams"].dataType
    fields = []
    for field in params_schema.fields:
        value = params.getField(field.name)
        if isinstance(field.dataType, T.TimestampType):
            value = F.unix_seconds(value)
        fields.append(value.alias(field.name))
    return F.to_json(
        F.struct(
            name.alias("eventName"),
            F.unix_seconds(ts).alias("eventTime"),
            F.when(params.isNotNull(), F.struct(*fields)).alias("eventParams"),
        ),
        {"ignoreNullFields": "true"},
    )
