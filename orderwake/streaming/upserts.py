"""Streaming jobs that incrementally update result tables without dropping late events.

State is kept in tables rather than a state store, so it can scale with the number of orders and be queried
and compacted. Each table is keyed so that a batch of recent events touches few key ranges. Jobs that
write multiple tables order their writes so that a partially written batch is safe to retry.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderwake.functions.events import time_if_status
from orderwake.functions.times import MINUTE, to_micros, utc_day
from orderwake.operators import running
from orderwake.operators.codec import decode
from orderwake.operators.events import (
    filter_timestamped_events,
    filter_timestamped_upserts,
    filter_valid_events,
)
from orderwake.operators.versions import (
    VERSIONS,
    get_affected_ranges,
    get_affected_versions,
    get_changed_versions,
    merge_version_events,
)
from orderwake.schemas import EVENT_COLUMNS, WINDOW_COLUMNS, TableSpec
from orderwake.session import cached, default_settings
from orderwake.sources.commits import Batch
from orderwake.sources.tables import open_parquet_table, open_table
from orderwake.streaming.subscription import Subscription

LATEST_EVENTS = TableSpec(EVENT_COLUMNS, key=("order_id",))

STATUS_TOTALS = TableSpec(
    {
        "totals_no": "bigint",
        "batch_day": "date",
        "status": "string",
        "live_orders": "bigint",
        "priced_orders": "bigint",
        "total_amount": "bigint",
    }
)

ORDER_METRICS = TableSpec(
    WINDOW_COLUMNS
    | {"event_count": "bigint", "distinct_orders": "bigint", "order_amount": "bigint"},
    key=("window_start", "status"),
)

ORDER_WINDOWS = TableSpec(
    {
        "window_start": "timestamp",
        "status": "string",
        "order_id": "bigint",
        "amount": "bigint",
    },
    key=running.ORDER_WINDOW_KEY,
)

PAYMENTS = TableSpec(
    {"order_id": "bigint", "paid_at": "timestamp"}, key=("order_id", "paid_at")
)

CREATIONS = TableSpec(
    {"created_at": "timestamp", "order_id": "bigint"}, key=("created_at", "order_id")
)

PAYMENT_OUTCOMES = TableSpec(
    {
        "order_id": "bigint",
        "created_at": "timestamp",
        "paid_at": "timestamp",
        "outcome": "string",
    },
    key=("order_id",),
)

# If every batch partition is within this size, Spark uses a shuffled hash join and avoids sorting stored rows.
_HASH_JOIN_SETTINGS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


def start_latest_events(
    spark: SparkSession, subscription: Subscription, output: str
) -> StreamingQuery:
    """Upsert the latest event per order, retaining deletes so the result is independent of batch boundaries."""
    latest_table = open_table(spark, output, LATEST_EVENTS)

    def process_batch(events: DataFrame, batch: Batch) -> None:
        with cached(events):
            updates = running.get_order_updates(
                latest_table.lookup(events.select("order_id")), events
            )
            latest_table.upsert(updates.select("order_id", "new.*"), batch)

    return subscription.run(
        filter_valid_events(_read_events(spark, subscription)), process_batch
    )


def start_status_totals(
    spark: SparkSession, subscription: Subscription, output: str, memory: str
) -> StreamingQuery:
    """After each batch, append live order counts and amounts per status under the next ``totals_no``.

    The state table at ``memory`` holds each order's latest event, used to look up its previous status.
    """
    totals_table = open_parquet_table(spark, output, STATUS_TOTALS)
    latest_table = open_table(spark, memory, LATEST_EVENTS)

    def process_batch(messages: DataFrame, batch: Batch) -> None:
        events = filter_valid_events(messages)
        with cached(messages), cached(
            running.get_order_updates(
                latest_table.lookup(events.select("order_id")), events
            )
        ) as updates:
            totals_no = totals_table.notes().get("totals_no", 0) + 1
            updated_totals = running.update_status_totals(
                totals_table.read().where(f"totals_no = {totals_no - 1}"), updates
            )
            batch_columns = {
                "totals_no": F.lit(totals_no),
                "batch_day": messages.agg(F.max(utc_day("broker_time"))).scalar(),
            }
            totals_table.append(
                updated_totals.withColumns(batch_columns),
                batch,
                {"totals_no": totals_no},
            )
            latest_table.upsert(updates.select("order_id", "new.*"), batch)

    return subscription.run(
        _read_events(spark, subscription, "broker_time"), process_batch
    )


def start_order_metrics(
    spark: SparkSession, subscription: Subscription, output: str, memory: str
) -> StreamingQuery:
    """Maintain event counts, distinct orders and order amounts per 5-minute window and status, including open windows.

    The state table at ``memory`` holds the orders counted in each window and their maximum amounts in that window.
    """
    metrics_table = open_parquet_table(spark, output, ORDER_METRICS)
    state_table = open_table(spark, memory, ORDER_WINDOWS)

    def process_batch(events: DataFrame, batch: Batch) -> None:
        with cached(events), cached(
            running.compute_order_window_changes(state_table.lookup(events), events)
        ) as changes:
            metrics_table.upsert(
                running.update_order_metrics(metrics_table.lookup(changes), changes),
                batch,
            )
            state_table.upsert(
                changes.where("is_first OR NOT amount <=> amount_before"), batch
            )

    return subscription.run(
        running.assign_event_windows(_read_events(spark, subscription)), process_batch
    )


def start_payment_deadlines(
    spark: SparkSession,
    subscription: Subscription,
    output: str,
    memory: str,
    deadline: timedelta = 30 * MINUTE,
) -> StreamingQuery:
    """Maintain each created order's payment outcome, using the maximum event time seen as the current time.

    State tables under ``memory`` hold payments, keyed by order and time because they may arrive before the
    creation event, and creations, keyed by time. Each batch re-evaluates its own orders and those whose
    deadline has just expired, reading only the payments within their payment windows.
    """
    outcomes_table = open_table(spark, output, PAYMENT_OUTCOMES)
    payments_table = open_parquet_table(spark, f"{memory}/payments", PAYMENTS)
    creations_table = open_parquet_table(spark, f"{memory}/creations", CREATIONS)

    def process_batch(events: DataFrame, batch: Batch) -> None:
        created_or_paid = events.where("status IN ('CREATED', 'PAID')")
        batch_orders = created_or_paid.groupBy("order_id").agg(
            F.min(time_if_status("CREATED")).alias("created_at")
        )
        with cached(events), cached(batch_orders):
            max_event_micros = events.agg(
                F.expr("max(unix_micros(event_time))")
            ).first()[0]
            if max_event_micros is None:
                return
            payments = events.where("status = 'PAID'").selectExpr(
                "order_id", "event_time AS paid_at"
            )
            payments_table.upsert(payments.distinct(), batch)
            previous_clock = creations_table.notes().get("clock", max_event_micros)
            clocks = {
                "previous_clock": previous_clock,
                "clock": max(previous_clock, max_event_micros),
            }
            creations_table.upsert(
                batch_orders.where("created_at IS NOT NULL"), batch, notes=clocks
            )
            # Read the clocks back from the table so that a retry uses the values committed by the first attempt.
            update_outcomes(
                batch_orders, *(creations_table.notes()[name] for name in clocks), batch
            )

    def update_outcomes(
        batch_orders: DataFrame, previous_clock: int, clock: int, batch: Batch
    ) -> None:
        since, until = (
            f"timestamp_micros({micros - to_micros(deadline)})"
            for micros in (previous_clock, clock)
        )
        key_sql = "struct({} AS created_at, bigint(NULL) AS order_id)"
        expired = creations_table.lookup_between(
            spark.sql(
                f"SELECT {key_sql.format(since)} AS low, {key_sql.format(until)} AS high"
            )
        )
        affected = batch_orders.unionByName(
            expired.where(f"created_at >= {since} AND created_at < {until}")
        )
        with cached(
            running.compute_payment_deadlines(
                outcomes_table.lookup(affected), affected, deadline
            )
        ) as deadlines:
            key_ranges = deadlines.selectExpr(
                "struct(order_id, created_at AS paid_at) AS low",
                "struct(order_id, due_at AS paid_at) AS high",
            )
            now = F.timestamp_micros(F.lit(clock))
            outcomes_table.upsert(
                running.compute_payment_outcomes(
                    deadlines, payments_table.lookup_between(key_ranges), now
                ),
                batch,
            )

    upsert_events = filter_timestamped_upserts(_read_events(spark, subscription))
    return subscription.run(
        upsert_events.select("order_id", "status", "event_time"), process_batch
    )


def start_versioning(
    spark: SparkSession, subscription: Subscription, output: str
) -> StreamingQuery:
    """Maintain the versioned order table, reading each order's history only back to its earliest event in the batch."""
    versions_table = open_table(spark, output, VERSIONS)

    def process_batch(events: DataFrame, batch: Batch) -> None:
        with default_settings(spark, _HASH_JOIN_SETTINGS), cached(events), cached(
            get_affected_ranges(events)
        ) as key_ranges:
            affected = get_affected_versions(
                versions_table.lookup_between(key_ranges), key_ranges
            )
            with cached(merge_version_events(affected, events)) as merged:
                versions_table.upsert(get_changed_versions(merged), batch)

    return subscription.run(
        filter_timestamped_events(_read_events(spark, subscription)), process_batch
    )


def _read_events(
    spark: SparkSession, subscription: Subscription, *message_columns: str
) -> DataFrame:
    return decode(subscription.messages(spark)).selectExpr(
        *EVENT_COLUMNS, *message_columns
    )
