"""Reports on the state table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwake.functions.events import OPEN_STATUSES
from orderwake.functions.times import (
    DAY,
    HOUR,
    to_micros,
    micros_between,
    whole_units_between,
)


def preview(state: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return the first ``num_rows`` rows by order id, numbered from 1."""
    first_rows = state.orderBy("order_id").limit(num_rows)
    return first_rows.selectExpr("row_number() OVER (ORDER BY order_id) AS row_no", "*")


def summarise_by_status(state: DataFrame) -> DataFrame:
    """Return the count, share and amount of live orders for each status."""
    return state.groupBy("status").agg(
        F.expr("count(*) AS live_orders"),
        (F.count("*") / state.agg(F.count("*")).scalar()).alias("order_share"),
        F.expr("sum(amount) AS total_amount"),
        F.expr("sum(amount) / nullif(count(amount), 0) AS mean_amount"),
        F.expr("max(updated_at) AS last_updated_at"),
    )


def find_stuck_orders(
    state: DataFrame, idle_threshold: timedelta = 2 * DAY
) -> DataFrame:
    """Find open orders idle for longer than ``idle_threshold``, or whose null event time blocks updates.

    Idle time is measured up to the table's last write, so a stopped job does not make every order look stuck.
    """
    last_write_time = state.agg(F.max("updated_at")).scalar()
    open_orders = state.where(f"status IN {OPEN_STATUSES}").withColumn(
        "now", last_write_time
    )
    is_stuck = F.isnull("event_time") | (
        micros_between("event_time", "now") > to_micros(idle_threshold)
    )
    idle_hours = whole_units_between("event_time", "now", HOUR).alias("idle_hours")
    return open_orders.where(is_stuck).select(
        "order_id", "user_id", "amount", "status", "event_time", idle_hours
    )


def summarise_by_user(state: DataFrame) -> DataFrame:
    """Return each user's live order counts by outcome and total amount excluding cancelled orders."""
    return state.groupBy("user_id").agg(
        F.expr("count(*) AS order_count"),
        F.expr(f"count_if(status IN {OPEN_STATUSES}) AS open_orders"),
        F.expr("count_if(status = 'DELIVERED') AS delivered_orders"),
        F.expr("count_if(status = 'CANCELLED') AS cancelled_orders"),
        F.expr("sum(if(status = 'CANCELLED', 0, coalesce(amount, 0))) AS net_amount"),
        F.expr("max(event_time) AS last_event_time"),
    )
