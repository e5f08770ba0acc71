"""Diagnose and repair messages that fail validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwake.functions.events import CREATE, UPDATE, missing_fields
from orderwake.functions.times import utc_day
from orderwake.operators.events import filter_invalid_events
from orderwake.schemas import MESSAGE_COLUMNS


def quarantine(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages in their raw form, each with a rejection ``reason``.

    The reason is ``empty``, ``unreadable``, or the names of the missing required fields.
    """
    reason = (
        F.when(F.expr("coalesce(length(msg_value), 0) = 0"), "empty")
        .when(F.expr("NOT is_object"), "unreadable")
        .otherwise(missing_fields())
    )
    return filter_invalid_events(decoded).select(
        *MESSAGE_COLUMNS, reason.alias("reason")
    )


def repair_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Repair decoded dead letters, setting ``outcome`` to ``redriven`` (repaired) or ``parked`` (unchanged).

    A message is repairable if it has an order id and either an op or a status.
    A missing event id is derived from the partition and offset, so the repair is idempotent.
    """
    repairs = {
        "op": f"if(status = 'CREATED', '{CREATE}', '{UPDATE}')",
        "event_id": "concat_ws('-', 'dlq', string(partition_id), string(msg_offset))",
    }
    outcome = "if(order_id IS NOT NULL AND coalesce(op, status) IS NOT NULL, 'redriven', 'parked')"
    return dead_letters.withColumn("outcome", F.expr(outcome)).withColumns(
        {
            name: F.expr(f"coalesce({name}, if(outcome = 'redriven', {fix}, NULL))")
            for name, fix in repairs.items()
        }
    )


def triage_dead_letters(dead_letters: DataFrame, state: DataFrame) -> DataFrame:
    """Summarise decoded dead letters by day and missing fields, counting orders absent from the state table."""
    per_order = dead_letters.groupBy(
        utc_day("broker_time").alias("broker_day"),
        missing_fields().alias("missing_fields"),
        "order_id",
    ).agg(F.expr("count(*) AS letters"), F.expr("sum(amount) AS amount"))
    known_orders = state.selectExpr("order_id", "true AS is_known")
    return (
        per_order.join(known_orders, "order_id", "left")
        .groupBy("broker_day", "missing_fields")
        .agg(
            F.expr("sum(letters) AS letters"),
            F.expr("count(order_id) AS distinct_orders"),
            F.expr(
                "count_if(order_id IS NOT NULL AND is_known IS NULL) AS unknown_orders"
            ),
            F.expr("sum(amount) AS total_amount"),
        )
    )
