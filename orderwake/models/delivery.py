"""Predict an order's transit time when it is shipped."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwake.functions.events import time_if_status
from orderwake.functions.times import HOUR, to_micros, micros_between, utc_day
from orderwake.models.regression import AMOUNT_FEATURES, fit_linear, with_amount_level
from orderwake.operators.events import filter_timestamped_upserts
from orderwake.operators.hot_keys import with_key_totals
from orderwake.session import checkpoint_dataframe

_FEATURES = (*AMOUNT_FEATURES, *(f"weekday = {day}" for day in range(7)))

# Log transit time, quantised in steps of 1%. Low cardinality keeps exact medians cheap.
_SCALED_LOG_HOURS_SQL = "int(round(ln(actual_hours + 0.01) * 100))"


def predict_transit_times(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on deliveries before the cutoff and predict transit times for orders shipped at or after it.

    The median transit time is modelled as a power of the amount times a factor for the weekday.
    Medians are fitted because they minimise the absolute error and are robust to bad timestamps.
    Returns ``order_id``, ``shipped_at``, ``predicted_hours`` and, where known, ``actual_hours``.
    """
    is_training = F.col("delivered_at") < cutoff
    shipments = with_amount_level(
        checkpoint_dataframe(_extract_shipments(history)), is_training
    )
    feature_groups = (
        _drop_censored_deliveries(shipments.where(is_training), cutoff)
        .groupBy("amount_level", "weekday")
        .agg(
            F.expr(f"median({_SCALED_LOG_HOURS_SQL}) / 100 AS label"),
            F.expr("count(*) AS weight"),
        )
    )
    predicted = F.exp(fit_linear(feature_groups, _FEATURES, "gaussian")).alias(
        "predicted_hours"
    )
    return shipments.where(F.col("shipped_at") >= cutoff).select(
        "order_id", "shipped_at", "actual_hours", predicted
    )


def _drop_censored_deliveries(deliveries: DataFrame, cutoff: datetime) -> DataFrame:
    """Drop orders shipped within the p90 transit time of the cutoff, unless that would drop every row.

    That period is right-censored: only its fastest shipments were delivered before the cutoff.
    """
    hours_to_cutoff = (
        F.unix_micros(F.lit(cutoff)) - F.unix_micros("shipped_at")
    ) / to_micros(HOUR)
    scaled_log_p90, max_hours_to_cutoff = deliveries.agg(
        F.expr(f"percentile({_SCALED_LOG_HOURS_SQL}, 0.9)"), F.max(hours_to_cutoff)
    ).first()
    if scaled_log_p90 is None or max_hours_to_cutoff < math.exp(scaled_log_p90 / 100):
        return deliveries
    return deliveries.where(hours_to_cutoff >= math.exp(scaled_log_p90 / 100))


def _extract_shipments(history: DataFrame) -> DataFrame:
    """Return each shipped order's first shipping time, its amount at that time, and the next delivery time."""
    events = filter_timestamped_upserts(history).where(
        "status IN ('SHIPPING', 'DELIVERED')"
    )
    with_shipped_at = with_key_totals(
        events, "order_id", shipped_at=F.min(time_if_status("SHIPPING"))
    )
    orders = (
        with_shipped_at.where("event_time >= shipped_at")
        .groupBy("order_id", "shipped_at")
        .agg(
            F.expr(
                "max(if(status = 'SHIPPING' AND event_time = shipped_at, amount, NULL)) AS amount"
            ),
            F.min(time_if_status("DELIVERED")).alias("delivered_at"),
        )
    )
    return orders.withColumns(
        {
            "actual_hours": micros_between("shipped_at", "delivered_at")
            / to_micros(HOUR),
            "weekday": F.weekday(utc_day("shipped_at")),
        }
    )
