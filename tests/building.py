"""Builders for small test inputs. All IDs, users, amounts and malformed messages are synthetic."""

from __future__ import annotations

import json
import random
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderwake.functions.events import STATUSES
from orderwake.plans.export import EXPORTED_TABLES
from orderwake.schemas import EVENT_COLUMNS, HISTORY, MESSAGE_COLUMNS
from orderwake.session import create_local_dataframe

START = datetime(2025, 3, 17, tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after ``START``."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def collected_at(seconds: float) -> datetime:
    """Return ``at(seconds)`` as a naive UTC datetime, matching the output of ``comparing.rows``."""
    return at(seconds).replace(tzinfo=None)


def event(event_id="e", op="u", order_id=1, second=0, batch=0, **overrides) -> dict:
    """Build a history row for an event at ``second``, ingested in the given batch."""
    return {
        "event_id": event_id,
        "op": op,
        "order_id": order_id,
        "user_id": "ann",
        "amount": 10,
        "status": "CREATED",
        "event_time": at(second),
        "ingest_time": at(86_400 + 60 * batch),
    } | overrides


def encode_event_json(row: Mapping) -> bytes:
    """Serialize an event to JSON bytes, as a producer would."""
    return json.dumps(
        {name: row[name] for name in EVENT_COLUMNS}, default=datetime.isoformat
    ).encode()


def make_dataframe(
    spark: SparkSession,
    rows: Iterable[Mapping],
    columns: Mapping[str, str] = HISTORY.columns,
) -> DataFrame:
    return create_local_dataframe(
        spark, [[row.get(name) for name in columns] for row in rows], columns
    )


def messages(
    values: Iterable[bytes | Mapping | None], first_offset: int = 0, day: int = 0
) -> list[dict]:
    """Build messages with consecutive offsets in one partition from events or raw payloads."""
    return [
        {
            "msg_value": (
                encode_event_json(value) if isinstance(value, Mapping) else value
            ),
            "partition_id": 0,
            "msg_offset": offset,
            "broker_time": at(day * 86_400 + offset),
        }
        for offset, value in enumerate(values, first_offset)
    ]


def write_parquet(
    path: Path, rows: Sequence[Mapping], columns: Mapping[str, str]
) -> None:
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns.items())
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def send(topic: Path, values: Iterable[bytes | Mapping | None]) -> None:
    """Append one file of messages to a file-based topic, timestamped a day after the previous file."""
    file_count = len(list(topic.glob("*.parquet")))
    rows = messages(values, first_offset=1000 * file_count, day=file_count)
    write_parquet(topic / f"{uuid.uuid4().hex}.parquet", rows, MESSAGE_COLUMNS)


def write_export(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all export tables as Parquet, leaving unspecified tables empty."""
    for name, columns in EXPORTED_TABLES.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), columns)
    return str(folder)


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables with many nulls, ties, duplicates, boundary timestamps and extreme values, skewed to one order."""
    rng = random.Random(seed)
    history = []
    for _ in range(900):
        ingest_time = datetime(
            2025,
            3,
            rng.choice([8, 9, 10, 11, 12, 14]),
            rng.choice([0, 0, 6, 23]),
            tzinfo=UTC,
        )
        ingest_time += timedelta(
            minutes=rng.choice([0, 1, 6, 20, 59]), microseconds=rng.choice([0, 0, 0, 1])
        )
        row = _make_edge_case_event(rng, ingest_time) | {"ingest_time": ingest_time}
        history += [row] * rng.choice([1] * 20 + [2, 9])
        if rng.random() < 0.05:
            history.append(row | {"ingest_time": ingest_time + timedelta(minutes=1)})

    current_orders = {}
    for row in rng.sample(history, 70) + [
        event(order_id=-7),
        event(order_id=-8, second=None),
    ]:
        if row["order_id"] is not None and row["event_id"] is not None:
            current_orders[row["order_id"]] = row | {
                "last_event_id": row["event_id"],
                "updated_at": row["ingest_time"],
            }

    files = [
        {
            "file_path": f"data/{rng.choice('aZé')}{index}.parquet",
            "table_name": rng.choice(
                ["orders_bronze", "orders_current", "orders_current", "Orders_Current"]
            ),
            "record_count": rng.choice([0, 1, 500]),
            "file_size_in_bytes": rng.choice(
                [0, 1, 3000, 32_768, 65_535, 65_536, 2**40]
            ),
            "min_order_id": _make_edge_case_order_id(rng),
            "max_order_id": _make_edge_case_order_id(rng),
            "committed_at": at(rng.randrange(5)),
        }
        for index in range(120)
    ]
    return {
        "orders_bronze": history,
        "orders_current": list(current_orders.values()),
        "orders_raw": _make_edge_case_messages(rng, 800, history),
        "orders_dlq": _make_edge_case_messages(rng, 120, history),
        "data_files": files,
    }


def _make_edge_case_order_id(rng: random.Random) -> int | None:
    edge_case_id = rng.choice([None, 0, -1, 2**53, 2**53 + 1, 2**63 - 1, -(2**63)])
    return rng.choices([7, rng.randrange(60), edge_case_id], [35, 55, 10])[0]


def _make_edge_case_event(rng: random.Random, arrival_time: datetime) -> dict:
    delay = timedelta(
        minutes=rng.choice([0, 0, 0, 5, 10, 15, 30, 30, 60, -5, 1440, 2880])
    )
    event_time = (
        arrival_time - delay - timedelta(milliseconds=rng.choice([0, 0, 0, 0, 1, 999]))
    )
    bad_event_time = rng.choice(
        [None, None, None, EPOCH, EPOCH - timedelta(hours=9, microseconds=1)]
    )
    return {
        "event_id": rng.choices([f"e{rng.randrange(40)}", "", None], [92, 3, 5])[0],
        "op": rng.choices(["c", "u", "d", "D", "", None], [25, 48, 15, 3, 3, 6])[0],
        "order_id": _make_edge_case_order_id(rng),
        "user_id": rng.choice(
            ["ann", "ann", "Ann", "ann ", "", None, "é", "é", "ｚ", "🛒", 'a"\\\n']
        ),
        "amount": rng.choice([None, None, 0, -5, 5, 10, 990, 2**53 + 1]),
        "status": rng.choice(
            [*STATUSES, *STATUSES[:4], "CREATED", "PAID", None, "", "paid", "null"]
        ),
        "event_time": bad_event_time if rng.random() < 0.08 else event_time,
    }


def _make_edge_case_messages(
    rng: random.Random, count: int, history: list[dict]
) -> list[dict]:
    rows, offsets = [], [0, 62, 2**20 - 40]
    for _ in range(count):
        arrival_time = at(
            86_400 * rng.randrange(3)
            + 300 * rng.choice([0, 1, 2, 6, 12, 13, 280, 286, 287])
        )
        row = (
            rng.choice(history)
            if rng.random() < 0.1
            else _make_edge_case_event(rng, arrival_time)
        )
        payload = _make_edge_case_payload(rng, row)
        for _ in range(rng.choice([1] * 10 + [3])):
            partition = rng.randrange(3)
            offsets[partition] += rng.choice([1] * 12 + [2, 3, 64, 200, 2**21])
            rows.append(
                {
                    "msg_key": rng.choice([str(row["order_id"])] * 8 + [None, "other"]),
                    "msg_value": payload,
                    "partition_id": partition,
                    "msg_offset": offsets[partition],
                    "broker_time": arrival_time,
                }
            )
    return rows


def _make_edge_case_payload(rng: random.Random, row: dict) -> bytes | None:
    fields = {
        name: row[name]
        for name in EVENT_COLUMNS
        if row[name] is not None or rng.random() < 0.5
    }
    if event_time := row["event_time"]:
        iso_with_offset = event_time.astimezone(
            timezone(timedelta(hours=9))
        ).isoformat()
        time_strings = [
            event_time.replace(tzinfo=None).isoformat(),
            event_time.replace(tzinfo=None).isoformat(" ") + "Z",
            iso_with_offset,
        ]
        fields["event_time"] = rng.choice(
            time_strings * 8
            + [event_time.date().isoformat(), "2025-02-30", "2025", 1742290000]
        )
    overrides = [
        {"event_type": "X"},
        {"event_type": 3},
        {"amount": "12"},
        {"amount": 1.5},
        {"user_id": 42},
        {"OP": "d"},
    ]
    fields |= rng.choice(
        overrides
        + [{"refund": {"op": "d", "order_id": 1}, "tags": ["op"], "gift": True}]
        + [{}] * 14
    )
    payload = json.dumps(
        fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, None, 1])
    ).encode()
    # Deliberately corrupted payloads.
    malformed = rng.choice(
        [
            None,
            b"",
            b"{}",
            b"null",
            b"words",
            b"\x00\xff",
            payload[:-1],
            payload[:25],
            b"[" + payload + b"]",
        ]
    )
    return malformed if rng.random() < 0.06 else payload
