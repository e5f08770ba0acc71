"""Query, validate, deduplicate and sample the append-only history table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwake.functions.events import (
    CREATE,
    DELETE,
    PRECEDENCE,
    STATUSES,
    UPDATE,
    is_delete,
    is_valid,
)
from orderwake.functions.times import utc_day
from orderwake.operators.events import (
    get_latest_events,
    filter_timestamped_events,
    filter_valid_events,
)
from orderwake.schemas import EVENT_COLUMNS, ORDER_COLUMNS


def get_latest_events_with_counts(history: DataFrame) -> DataFrame:
    """Return each order's latest valid event, including deletes, and its valid event count."""
    latest = get_latest_events(
        filter_valid_events(history), totals=[F.expr("count(*) AS event_count")]
    )
    return latest.select(*EVENT_COLUMNS, "event_count")


def orders_as_of(history: DataFrame, as_of: datetime, known_at: datetime) -> DataFrame:
    """Return the live orders at event time ``as_of``, using only events ingested by ``known_at``."""
    visible_events = filter_timestamped_events(history).where(
        (F.col("event_time") <= as_of) & (F.col("ingest_time") <= known_at)
    )
    live_orders = get_latest_events(visible_events).where(~is_delete())
    return live_orders.withColumnRenamed("event_id", "last_event_id").select(
        *ORDER_COLUMNS
    )


def deduplicate_events(history: DataFrame) -> DataFrame:
    """Return one row per distinct event, with its earliest ``ingest_time`` and its row count as ``copies``."""
    dedup_columns = [name for name in history.columns if name != "ingest_time"]
    return history.groupBy(*dedup_columns).agg(
        F.expr("min(ingest_time) AS ingest_time"), F.expr("count(*) AS copies")
    )


def get_latest_deduplicated_events(history: DataFrame) -> DataFrame:
    """Return the full row of each order's latest valid event, breaking ties by earliest ``ingest_time``."""
    other_columns = [
        name for name in history.columns if name not in ("order_id", *PRECEDENCE)
    ]
    sort_key = F.struct(
        *PRECEDENCE, F.expr("-unix_micros(ingest_time) AS earliness"), *other_columns
    )
    latest = (
        filter_valid_events(history)
        .groupBy("order_id")
        .agg(F.max(sort_key).alias("kept"))
    )
    return latest.select("order_id", "kept.*").select(*history.columns)


def in_order_sample(fraction: float) -> Column:
    """Return a predicate that deterministically samples a fraction of orders by hashing ``order_id``."""
    hash_sql = "shiftrightunsigned(xxhash64('sample', order_id), 11)"
    return F.expr(f"order_id IS NOT NULL AND {hash_sql} < {int(fraction * 2**53)}")


def get_order_presence(history: DataFrame, state: DataFrame) -> DataFrame:
    """For each order in either table, return its history row count and whether it exists in the state table."""
    tagged_order_ids = history.selectExpr(
        "order_id", "false AS in_current"
    ).unionByName(state.selectExpr("order_id", "true AS in_current"))
    return tagged_order_ids.groupBy("order_id").agg(
        F.expr("count_if(NOT in_current) AS history_rows"),
        F.expr("bool_or(in_current) AS in_current"),
    )


def build_quality_report(history: DataFrame) -> DataFrame:
    """Count the rows that violate each data quality rule, per ingestion day."""
    rules = {
        "missing_key": ~is_valid(),
        "missing_time": F.expr("event_time IS NULL"),
        "future_time": F.expr("event_time > ingest_time"),
        "unknown_op": F.expr(f"op NOT IN {(CREATE, UPDATE, DELETE)}"),
        "unknown_status": F.expr(f"status NOT IN {STATUSES}"),
        "bad_amount": F.expr("amount <= 0"),
    }
    event_counts = history.groupBy(
        utc_day("ingest_time").alias("ingest_day"), *EVENT_COLUMNS
    ).agg(
        F.expr("count(*) AS copies"),
        F.count_if(rules["future_time"]).alias("future_copies"),
    )
    # Only future_time depends on ingest_time, so it is the only rule that can differ between duplicates.
    violation_counts = {
        name: F.when(rule, F.col("copies")).otherwise(0) for name, rule in rules.items()
    }
    violation_counts["future_time"] = F.col("future_copies")
    return event_counts.groupBy("ingest_day").agg(
        F.expr("sum(copies) AS total_rows"),
        *(F.sum(row_count).alias(name) for name, row_count in violation_counts.items()),
        F.expr("sum(copies - 1) AS extra_copies"),
    )


def find_event_id_conflicts(history: DataFrame, pending_events: DataFrame) -> DataFrame:
    """Find event ids with more than one distinct payload across the history and pending events."""
    events = history.selectExpr(*EVENT_COLUMNS, "0L AS from_topic").unionByName(
        pending_events.selectExpr(*EVENT_COLUMNS, "1L AS from_topic")
    )
    distinct_payloads = (
        events.where("event_id IS NOT NULL")
        .groupBy(*EVENT_COLUMNS)
        .agg(F.expr("count(*) AS row_count"), F.expr("sum(from_topic) AS topic_rows"))
    )
    per_event_id = distinct_payloads.groupBy("event_id").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(topic_rows) AS topic_rows"),
        F.expr("count(*) AS variants"),
        F.expr("count(DISTINCT order_id) AS distinct_orders"),
    )
    return per_event_id.where("variants > 1")
