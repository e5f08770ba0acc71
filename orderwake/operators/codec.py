"""Decode JSON messages into typed events and encode them back, for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwake.functions.messages import (
    SENTINEL_FIELD,
    wrap_with_sentinel,
    sentinel_hash,
)
from orderwake.functions.times import parse_event_time
from orderwake.schemas import EVENT_COLUMNS, HISTORY

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Timestamp wire formats: producers use whole seconds without a time zone; dead letters use milliseconds.
_EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
_EXACT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_DEAD_LETTER_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def decode(messages: DataFrame, fields: Mapping[str, str] = EVENT_COLUMNS) -> DataFrame:
    """Parse messages, adding a column per field and ``is_object`` (true for a single JSON object).

    Malformed messages never fail the job: an unparseable message yields null for every field, and a
    type mismatch nulls only that field. Unknown fields are ignored; field names are case-sensitive.
    """
    timestamp_fields = [
        name for name, data_type in fields.items() if data_type == "timestamp"
    ]
    fields_ddl = ", ".join(
        f"{name}: {'string' if name in timestamp_fields else data_type}"
        for name, data_type in fields.items()
    )
    schema = f"array<struct<{fields_ddl}, {SENTINEL_FIELD}: bigint>>"
    parsed = messages.withColumn(
        "_values", F.from_json(wrap_with_sentinel(), schema, _STRICT_JSON_OPTIONS)
    )
    payload_array = F.when(
        F.get("_values", 1)[SENTINEL_FIELD] == sentinel_hash(),
        F.array(F.get("_values", 0)),
    )
    # The generator blocks predicate pushdown, which would reparse the message for each filter.
    return (
        parsed.select(*messages.columns, F.explode_outer(payload_array).alias("_value"))
        .selectExpr(
            "* EXCEPT (_value)",
            *(f"_value.{name}" for name in fields),
            "_value IS NOT NULL AS is_object",
        )
        .withColumns({name: parse_event_time(name) for name in timestamp_fields})
    )


def decode_fields(messages: DataFrame, *field_names: str) -> DataFrame:
    """Decode only the named event fields, avoiding the cost of converting the others."""
    return decode(messages, {name: EVENT_COLUMNS[name] for name in field_names})


def with_ingest_time(events: DataFrame) -> DataFrame:
    """Add the processing time as ``ingest_time``. In a stream, it is stable across micro-batch retries."""
    return events.withColumn("ingest_time", F.current_timestamp())


def encode(events: DataFrame, exact_times: bool = False) -> DataFrame:
    """Encode events as messages in the producer format, keyed by order id. Null fields are included.

    Timestamps are truncated to whole seconds to match the producers, unless ``exact_times`` is set.
    """
    time_format = _EXACT_TIME_FORMAT if exact_times else _EVENT_TIME_FORMAT
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": time_format,
        "timeZone": "UTC",
    }
    value = F.to_json(F.struct(*EVENT_COLUMNS), options)
    return events.select(
        F.expr("string(order_id) AS msg_key"), value.alias("msg_value")
    )


def encode_dead_letters(rejected_events: DataFrame) -> DataFrame:
    """Encode rejected events as unkeyed dead-letter messages containing the non-null history columns as JSON."""
    options = {
        "ignoreNullFields": "true",
        "timestampFormat": _DEAD_LETTER_TIME_FORMAT,
        "timeZone": "UTC",
    }
    value = F.to_json(F.struct(*HISTORY.columns), options)
    return rejected_events.select(
        F.expr("string(NULL) AS msg_key"), value.alias("msg_value")
    )
