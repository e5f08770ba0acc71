"""Three-way match each order's creation, payment and shipment, and report discrepancies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwake.functions.events import is_delete, is_valid
from orderwake.schemas import TableSpec

# The statuses that mark each step of an order.
STEPS = {
    "creation": ["CREATED"],
    "payment": ["PAID"],
    "shipment": ["SHIPPING", "DELIVERED"],
}

MATCHES = TableSpec(
    {"order_id": "bigint", "finding": "string"}
    | dict.fromkeys(
        STEPS, "struct<event_time:timestamp,event_id:string,amount:bigint>"
    ),
    key=("order_id",),
)

_AMOUNT_COLUMNS_SQL = ", ".join(f"{step}.amount" for step in STEPS)
_FINDING_SQL = f"""CASE
    WHEN shipment IS NOT NULL AND payment IS NULL THEN 'shipped_unpaid'
    WHEN least({_AMOUNT_COLUMNS_SQL}) < greatest({_AMOUNT_COLUMNS_SQL}) THEN 'amount_mismatch'
    WHEN creation IS NULL THEN 'not_created'
    WHEN shipment IS NULL THEN 'not_shipped'
    ELSE 'matched'
END"""


def is_step(step: str) -> Column:
    """Return a predicate matching valid, timestamped upserts with one of the step's statuses. Never null."""
    return (
        is_valid()
        & F.isnotnull("event_time")
        & ~is_delete()
        & F.col("status").isin(STEPS[step])
    ).eqNullSafe(True)


def match_steps(events: DataFrame) -> DataFrame:
    """Return a ``MATCHES`` row for each order with any step, holding its latest event per step and the finding."""
    event = F.struct("event_time", "event_id", "amount")
    step_events = events.select(
        "order_id", *(F.when(is_step(step), event).alias(step) for step in STEPS)
    )
    return _latest(step_events.where(F.coalesce(*STEPS).isNotNull()))


def merge_matches(stored_matches: DataFrame, new_matches: DataFrame) -> DataFrame:
    """Merge new matches with their stored rows, returning only the orders in ``new_matches``."""
    return _latest(
        stored_matches.join(new_matches, "order_id", "semi").unionByName(new_matches)
    )


def select_findings(matches: DataFrame) -> DataFrame:
    """Select each order's ordered, paid and shipped amounts and its finding."""
    return matches.selectExpr(
        "order_id",
        "creation.amount AS ordered_amount",
        "payment.amount AS paid_amount",
        "shipment.amount AS shipped_amount",
        "finding",
    )


def _latest(step_events: DataFrame) -> DataFrame:
    latest = step_events.groupBy("order_id").agg(
        *(F.max(step).alias(step) for step in STEPS)
    )
    return latest.withColumn("finding", F.expr(_FINDING_SQL))
