"""Incrementally maintained results that accept arbitrarily late events.

Each function takes a batch and the stored rows it affects, and returns the updated rows to store.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwake.functions.amounts import wide_decimal_sql
from orderwake.functions.events import DELETE, UPDATE, is_delete, precedence_key
from orderwake.functions.times import floor_time, shift_time
from orderwake.operators.events import filter_timestamped_upserts
from orderwake.operators.metrics import WINDOW
from orderwake.schemas import EVENT_COLUMNS, ORDER_COLUMNS

ORDER_WINDOW_KEY = ("window_start", "status", "order_id")


def state_to_events(state: DataFrame) -> DataFrame:
    """Convert state rows to equivalent update events."""
    return state.selectExpr(
        "*", "last_event_id AS event_id", f"'{UPDATE}' AS op"
    ).select(*EVENT_COLUMNS)


def to_state_with_tombstones(latest: DataFrame) -> DataFrame:
    """Convert each order's latest event to a state row, keeping deletes as ``is_deleted`` tombstones."""
    return latest.withColumnRenamed("event_id", "last_event_id").select(
        *ORDER_COLUMNS, is_delete().alias("is_deleted")
    )


def get_order_updates(latest: DataFrame, events: DataFrame) -> DataFrame:
    """Return orders that are new or have a newer event: ``new`` is the latest event and ``old`` the stored one."""
    new = events.groupBy("order_id").agg(F.max(precedence_key()).alias("new"))
    old = latest.select("order_id", precedence_key().alias("old"))
    return new.join(old, "order_id", "left").where("old IS NULL OR new > old")


def update_status_totals(totals: DataFrame, order_updates: DataFrame) -> DataFrame:
    """Subtract each updated order from the totals of its old status and add it to those of its new status.

    ``priced_orders`` counts orders with a non-null amount, to distinguish a zero sum from a null one.
    """
    deltas = (
        order_updates.selectExpr("stack(2, old, -1L, new, 1L) AS (event, sign)")
        .where(f"event.op <> '{DELETE}'")
        .selectExpr(
            "event.status",
            "sign AS live_orders",
            "if(event.amount IS NULL, 0, sign) AS priced_orders",
            f"sign * {wide_decimal_sql('event.amount')} AS total_amount",
        )
    )
    updated_totals = (
        totals.select(*deltas.columns)
        .unionByName(deltas)
        .groupBy("status")
        .agg(
            F.expr("sum(live_orders) AS live_orders"),
            F.expr("sum(priced_orders) AS priced_orders"),
            F.expr(
                "if(sum(priced_orders) > 0, bigint(sum(total_amount)), NULL) AS total_amount"
            ),
        )
    )
    return updated_totals.where("live_orders > 0")


def compute_order_window_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the new event count and before/after amounts per window, status and order in ``incoming``."""
    old = stored.selectExpr(*ORDER_WINDOW_KEY, "amount", "true AS is_stored")
    new = incoming.selectExpr(*ORDER_WINDOW_KEY, "amount", "false AS is_stored")
    changes = (
        old.unionByName(new)
        .groupBy(*ORDER_WINDOW_KEY)
        .agg(
            F.expr("count_if(NOT is_stored) AS new_events"),
            F.expr("NOT bool_or(is_stored) AS is_first"),
            F.expr("max(if(is_stored, amount, NULL)) AS amount_before"),
            F.expr("max(amount) AS amount"),
        )
    )
    return changes.where("new_events > 0")


def assign_event_windows(events: DataFrame) -> DataFrame:
    """Return the window start, status, order id and amount of each timestamped upsert."""
    window_start = floor_time("event_time", WINDOW).alias("window_start")
    return filter_timestamped_upserts(events).select(
        window_start, "status", "order_id", "amount"
    )


def update_order_metrics(metrics: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the output of ``compute_order_window_changes`` to the stored metrics of the affected windows."""
    increments = changes.selectExpr(
        "window_start",
        "status",
        "new_events AS event_count",
        "bigint(is_first) AS distinct_orders",
        f"{wide_decimal_sql('amount')} - coalesce(amount_before, 0) AS order_amount",
    )
    sums = [
        F.expr(f"bigint(sum({name})) AS {name}")
        for name in ("event_count", "distinct_orders", "order_amount")
    ]
    windows = (
        metrics.select(*increments.columns)
        .unionByName(increments)
        .groupBy("window_start", "status")
        .agg(*sums)
    )
    return windows.withColumn("window_end", shift_time("window_start", WINDOW))


def compute_payment_deadlines(
    outcomes: DataFrame, affected_orders: DataFrame, deadline: timedelta
) -> DataFrame:
    """Return ``order_id, created_at, due_at`` for the affected orders created in this batch or earlier.

    ``affected_orders`` has ``order_id`` and ``created_at``, which is null where only a payment has arrived.
    """
    existing = outcomes.select("order_id", "created_at").join(
        affected_orders, "order_id", "semi"
    )
    earliest = (
        existing.unionByName(affected_orders)
        .groupBy("order_id")
        .agg(F.min("created_at").alias("created_at"))
    )
    return earliest.where("created_at IS NOT NULL").withColumn(
        "due_at", shift_time("created_at", deadline)
    )


def compute_payment_outcomes(
    deadlines: DataFrame, payments: DataFrame, now: Column
) -> DataFrame:
    """Classify each order as ``paid`` on time, ``overdue`` as of ``now``, or still ``pending``.

    ``payments`` must contain every ``order_id, paid_at`` between an order's creation and its deadline.
    """
    on_time = payments.join(deadlines, "order_id").where(
        "paid_at BETWEEN created_at AND due_at"
    )
    orders = deadlines.join(
        on_time.groupBy("order_id").agg(F.min("paid_at").alias("paid_at")),
        "order_id",
        "left",
    )
    outcome = (
        F.when(F.isnotnull("paid_at"), "paid")
        .when(F.col("due_at") < now, "overdue")
        .otherwise("pending")
    )
    return orders.select("order_id", "created_at", "paid_at", outcome.alias("outcome"))
