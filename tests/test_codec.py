"""Tests for message decoding and encoding. All payloads, including the malformed ones, are synthetic."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from orderwake.operators.audits import detect_schema_drift
from orderwake.operators.codec import decode, encode, encode_dead_letters
from orderwake.operators.events import filter_invalid_events, filter_valid_events
from orderwake.schemas import EVENT_COLUMNS, MESSAGE_COLUMNS
from tests.building import make_edge_case_tables, event, make_dataframe, messages
from tests.comparing import rows

INVALID_JSON_OBJECTS = [
    None,
    b"",
    b"  ",
    b"not json",
    b"null",
    b"12",
    b'"text"',
    b'[{"op":"c"}]',
    b'{"op":"c"',
    b'{"op":"c",}',
    b'{"order_id":"x","op":"c","status":"cut off',
    b'{"op":"c","nested":{"a":1}',
    b'{"op":"c"} trailing',
    b'{"op":"c"}{"op":"d"}',
    b'{"op":"c"},{"op":"d"}',
    b'{"op":"c"}]',
    b'{"event_id":"e","op":"d","order_id":1}] junk }',
    b'{"event_id":"e","op":"d","order_id":1}],[{"op":"c"}',
    b'{"op":"d"},{"_end":0}] {}',
    b'{"op":"d","list":[{}',
    b"{'op':'c'}",
    b'{"op":"\xff"}',
]

FIELD_CASES = [
    ("{}", "op", None),
    (' \n{"op":\n"c"}\r\n', "op", "c"),
    ('{"op":""}', "op", ""),
    ('{"OP":"c"}', "op", None),
    ('{"refund":{"op":"d"}}', "op", None),
    ('{"event_id":7}', "event_id", "7"),
    ('{"order_id":"2"}', "order_id", None),
    ('{"order_id":9223372036854775807}', "order_id", 2**63 - 1),
    ('{"order_id":9223372036854775808}', "order_id", None),
    ('{"amount":1.5}', "amount", None),
    ('{"amount":1e2}', "amount", None),
    ('{"amount":1.5,"status":"PAID"}', "status", "PAID"),
    ('{"amount":{"status":"X"},"status":"PAID"}', "status", "PAID"),
    (json.dumps({"note": "x" * 200_000, "status": "PAID"}), "status", "PAID"),
]

TIMESTAMP_CASES = [
    ("2025-03-17", datetime(2025, 3, 17)),
    ("2025-03-09T02:30:00", datetime(2025, 3, 9, 2, 30)),
    ("2025-03-17 08:00:01.25", datetime(2025, 3, 17, 8, 0, 1, 250_000)),
    ("2025-03-17T08:00:00.123456789Z", datetime(2025, 3, 17, 8, 0, 0, 123_456)),
    ("2025-03-17T08:00:00+09:00", datetime(2025, 3, 16, 23)),
    ("1969-12-31T20:30:00-03:30", datetime(1970, 1, 1)),
    *(
        (invalid, None)
        for invalid in (
            "2025-02-30",
            "2025-03-17T25:00:00",
            "18/03/2025 10:15",
            "2025",
            "now",
            "",
            1742290000,
        )
    ),
]


def decoded(spark, payloads):
    return decode(make_dataframe(spark, messages(payloads), MESSAGE_COLUMNS))


def test_invalid_json_objects_decode_to_nulls(spark):
    result = rows(
        decoded(spark, INVALID_JSON_OBJECTS), "msg_offset", "is_object", *EVENT_COLUMNS
    )
    assert result == [
        (offset, False, *[None] * 7) for offset in range(len(INVALID_JSON_OBJECTS))
    ]


def test_fields_are_parsed_independently(spark):
    events = (
        decoded(spark, [text.encode() for text, _, _ in FIELD_CASES])
        .orderBy("msg_offset")
        .collect()
    )
    assert [
        (row.is_object, row[field]) for row, (_, field, _) in zip(events, FIELD_CASES)
    ] == [(True, expected) for _, _, expected in FIELD_CASES]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamps_parse_as_utc_regardless_of_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    events_df = decoded(
        session,
        [json.dumps({"event_time": text}).encode() for text, _ in TIMESTAMP_CASES],
    )
    assert rows(events_df, "msg_offset", "event_time") == list(
        enumerate(timestamp for _, timestamp in TIMESTAMP_CASES)
    )


def test_every_message_is_either_valid_or_invalid(spark):
    events_df = decode(
        make_dataframe(spark, make_edge_case_tables(2)["orders_raw"], MESSAGE_COLUMNS)
    )
    assert rows(
        filter_valid_events(events_df).unionByName(filter_invalid_events(events_df))
    ) == rows(events_df)


def test_encoding_is_compact_and_writes_nulls(spark):
    row = event(order_id=2**53 + 1, second=1.9, user_id='é🛒"\\\n\x1f/', amount=None)
    assert rows(encode(make_dataframe(spark, [row]))) == [
        (
            "9007199254740993",
            '{"event_id":"e","op":"u","order_id":9007199254740993,"user_id":"é🛒\\"\\\\\\n\\u001F/",'
            '"amount":null,"status":"CREATED","event_time":"2025-03-17T00:00:01"}',
        )
    ]


def test_round_trip_loses_only_subsecond_precision(spark):
    history = make_edge_case_tables(3)["orders_bronze"]
    truncated = [
        row
        | {"event_time": row["event_time"] and row["event_time"].replace(microsecond=0)}
        for row in history
    ]
    assert rows(decode(encode(make_dataframe(spark, history))), *EVENT_COLUMNS) == rows(
        make_dataframe(spark, truncated), *EVENT_COLUMNS
    )


def test_dead_letters_omit_nulls_and_have_no_key(spark):
    invalid_event = event(op=None, user_id=None, second=0.123999)
    assert rows(encode_dead_letters(make_dataframe(spark, [invalid_event]))) == [
        (
            None,
            '{"event_id":"e","order_id":1,"amount":10,"status":"CREATED",'
            '"event_time":"2025-03-17T00:00:00.123Z","ingest_time":"2025-03-18T00:00:00.000Z"}',
        )
    ]


def test_schema_drift_detection_distinguishes_json_types(spark):
    expected_types = {
        '"12"': "string",
        '"true"': "string",
        '"a\\"b\\\\"': "string",
        json.dumps("\\" * 100_000): "string",
        "-12": "integer",
        "1" * 20: "integer",
        "1" * 45: "integer",
        "1" * 20 + ".0": "decimal",
        "1.0": "decimal",
        "1e3": "decimal",
        "false": "boolean",
        "null": "null",
        '["x"]': "array",
        '{"inner": 1}': "object",
    }
    field_names = [f'f"{i:02d}' for i in range(len(expected_types))]
    payload = (
        "{"
        + ", ".join(
            f"{json.dumps(name)}: {value}"
            for name, value in zip(field_names, expected_types)
        )
        + "}"
    )
    drift_df = detect_schema_drift(
        make_dataframe(
            spark, messages([payload.encode(), *INVALID_JSON_OBJECTS]), MESSAGE_COLUMNS
        )
    )
    assert rows(drift_df, "field_name", "json_kind") == list(
        zip(field_names, expected_types.values())
    )
