"""Message and event schemas, and specs for the core tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


def to_ddl(columns: Mapping[str, str]) -> str:
    """Render a mapping from column name to SQL type as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    A table with a ``key`` stores one row per key, is range-partitioned and supports upserts. A table with
    ``day_of`` is partitioned by the UTC day of that timestamp column. Any other table is unkeyed and
    unpartitioned; compaction sorts it by ``sort_by`` to enable data skipping on that column.
    """

    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    day_of: str | None = None
    sort_by: str | None = None


MESSAGE_COLUMNS = {
    "msg_key": "string",
    "msg_value": "binary",
    "partition_id": "bigint",
    "msg_offset": "bigint",
    "broker_time": "timestamp",
}

# Partition and offset uniquely identify a message within its topic.
POSITION_COLUMNS = {"partition_id": "bigint", "msg_offset": "bigint"}

EVENT_COLUMNS = {
    "event_id": "string",
    "op": "string",
    "order_id": "bigint",
    "user_id": "string",
    "amount": "bigint",
    "status": "string",
    "event_time": "timestamp",
}

FILE_LIST_COLUMNS = {
    "file_path": "string",
    "table_name": "string",
    "record_count": "bigint",
    "file_size_in_bytes": "bigint",
    "min_order_id": "bigint",
    "max_order_id": "bigint",
    "committed_at": "timestamp",
}

ORDER_COLUMNS = {
    "order_id": "bigint",
    "user_id": "string",
    "amount": "bigint",
    "status": "string",
    "event_time": "timestamp",
    "last_event_id": "string",
}

WINDOW_COLUMNS = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "status": "string",
}

HISTORY = TableSpec(EVENT_COLUMNS | {"ingest_time": "timestamp"}, sort_by="order_id")

STATE = TableSpec(ORDER_COLUMNS | {"updated_at": "timestamp"}, key=("order_id",))

METRICS = TableSpec(
    WINDOW_COLUMNS | {"order_count": "bigint", "total_amount": "bigint"},
    day_of="window_start",
)
