"""Deduplicate and enrich events using stored rows. Pass a table's ``lookup`` for the batch, not the full table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwake.operators.hot_keys import left_join_skewed
from orderwake.schemas import POSITION_COLUMNS

DEDUP_KEYS = ["order_id", "event_id"]
_ARRIVAL_ORDER = ["broker_time", *POSITION_COLUMNS]


def deduplicate_new_events(events: DataFrame, seen_events: DataFrame) -> DataFrame:
    """Keep the first message to arrive for each order id and event id, excluding keys in ``seen_events``."""
    value_columns = [
        name for name in events.columns if name not in DEDUP_KEYS + _ARRIVAL_ORDER
    ]
    deduplicated = events.groupBy(*DEDUP_KEYS).agg(
        F.min(F.struct(*_ARRIVAL_ORDER, *value_columns)).alias("first")
    )
    return deduplicated.join(seen_events, DEDUP_KEYS, "anti").select(
        *DEDUP_KEYS, "first.*"
    )


def enrich(events: DataFrame, state: DataFrame) -> DataFrame:
    """Fill each event's null ``user_id`` and ``amount`` from its order's state row.

    Adds ``is_known`` (the order exists in the state table) and ``snapshot_status`` (its stored status).
    """
    state_lookup = state.selectExpr(
        "order_id", "struct(user_id, amount, status) AS known"
    )
    enriched_columns = {
        "user_id": F.expr("coalesce(user_id, known.user_id)"),
        "amount": F.expr("coalesce(amount, known.amount)"),
        "is_known": F.expr("known IS NOT NULL"),
        "snapshot_status": F.expr("known.status"),
    }
    return (
        left_join_skewed(events, state_lookup, "order_id")
        .withColumns(enriched_columns)
        .drop("known")
    )
