"""The versioned order table (SCD Type 2), in which each row is valid for an event-time interval.

The stored table has one row per order and timestamp, including deletes, because a late event can
only be placed correctly if the deletes around it are known. ``get_visible_versions`` filters them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwake.functions.events import DELETE, is_delete, precedence_key
from orderwake.operators.events import get_latest_events, filter_timestamped_events
from orderwake.operators.slices import lead_value, slice_large_groups, sum_preceding
from orderwake.schemas import TableSpec

VERSIONS = TableSpec(
    {
        "order_id": "bigint",
        "version_no": "bigint",
        "event_id": "string",
        "user_id": "string",
        "amount": "bigint",
        "status": "string",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "op": "string",
    },
    key=("order_id", "valid_from"),
)

_VALUE_COLUMNS = [name for name in VERSIONS.columns if name not in VERSIONS.key]
_VALUES_STRUCT = f"struct({', '.join(_VALUE_COLUMNS)})"
_IS_VERSION = f"bigint(op <> '{DELETE}')"


def build_versions(events: DataFrame) -> DataFrame:
    """Build the stored version rows, keeping the highest-precedence event per order and timestamp."""
    deduplicated = get_latest_events(
        filter_timestamped_events(events).withColumn("valid_from", F.col("event_time")),
        per=VERSIONS.key,
    )
    return _close_and_number_versions(
        deduplicated.withColumn("unread_versions", F.lit(0))
    ).select(*VERSIONS.columns)


def get_affected_ranges(events: DataFrame) -> DataFrame:
    """Return each order's key range, from its earliest new event (``low``) to the maximum timestamp (``high``)."""
    earliest = (
        filter_timestamped_events(events)
        .groupBy("order_id")
        .agg(F.min("event_time").alias("valid_from"))
    )
    return earliest.selectExpr(
        "struct(order_id, valid_from) AS low",
        f"struct(order_id, timestamp_micros({2**63 - 1}) AS valid_from) AS high",
    )


def get_affected_versions(stored: DataFrame, key_ranges: DataFrame) -> DataFrame:
    """Return the stored row that was valid at the start of each key range, and all later rows.

    The former has ``unread_versions``, the number of versions before it, as an offset for renumbering.
    """
    range_starts = key_ranges.selectExpr("low.order_id", "low.valid_from AS since")
    order_versions = stored.select(*VERSIONS.columns).join(range_starts, "order_id")
    version_offset = (
        f"if(valid_from <= since, version_no - {_IS_VERSION}, NULL) AS unread_versions"
    )
    return order_versions.where("valid_to IS NULL OR valid_to > since").selectExpr(
        *VERSIONS.columns, version_offset
    )


def merge_version_events(affected: DataFrame, events: DataFrame) -> DataFrame:
    """Merge new events into the output of ``get_affected_versions``, as input for ``get_changed_versions``."""
    old = affected.withColumn("event_time", F.col("valid_from")).select(
        *VERSIONS.key,
        "unread_versions",
        precedence_key().alias("old"),
        F.expr(f"{_VALUES_STRUCT} AS before"),
    )
    timestamped = filter_timestamped_events(events).withColumn(
        "valid_from", F.col("event_time")
    )
    new = timestamped.groupBy(*VERSIONS.key).agg(F.max(precedence_key()).alias("new"))
    merged = old.join(new, list(VERSIONS.key), "full").withColumn(
        "event", F.greatest("old", "new")
    )
    return merged.select(*VERSIONS.key, "unread_versions", "before", "event.*")


def get_changed_versions(merged: DataFrame) -> DataFrame:
    """Return the version rows that are new, or whose values, ``valid_to`` or ``version_no`` changed."""
    return (
        _close_and_number_versions(merged)
        .where(f"NOT before <=> {_VALUES_STRUCT}")
        .select(*VERSIONS.columns)
    )


def get_visible_versions(stored: DataFrame) -> DataFrame:
    """Filter out delete rows. A delete then appears as a gap between versions or as the end of the last one."""
    return stored.where(~is_delete()).drop("op")


def _close_and_number_versions(versions: DataFrame) -> DataFrame:
    """Set ``valid_to`` to the next ``valid_from`` and assign ``version_no``. Deletes reuse the previous number."""
    increment = F.expr(f"{_IS_VERSION} + zeroifnull(unread_versions)")
    intervals = slice_large_groups(versions, ["order_id"], ["valid_from"]).scan(
        valid_to=lead_value("valid_from"), earlier_versions=sum_preceding(increment)
    )
    return intervals.withColumn("version_no", F.col("earlier_versions") + increment)
