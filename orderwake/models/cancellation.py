"""Predict an order's cancellation probability at creation time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwake.functions.events import time_if_status
from orderwake.functions.times import utc_hour_of_day
from orderwake.models.regression import AMOUNT_FEATURES, fit_linear, with_amount_level
from orderwake.operators.events import filter_timestamped_upserts
from orderwake.operators.hot_keys import left_join_skewed
from orderwake.session import checkpoint_dataframe

_FEATURES = (*AMOUNT_FEATURES, *(f"hour div 6 = {quarter}" for quarter in (1, 2, 3)))

# Pseudo-count of expected cancellations that shrinks each user's factor towards the average user.
_USER_PRIOR = 2.0


def predict_cancellation_risk(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on events before the cutoff and score the orders created at or after it.

    A logistic regression on amount and time of day gives the baseline odds for an average user.
    These are scaled by each user's smoothed ratio of observed to expected cancellations.
    Returns ``order_id``, ``risk`` and, for evaluation, the ground-truth label ``cancelled``.
    """
    is_training = F.col("created_at") < cutoff
    orders = with_amount_level(
        checkpoint_dataframe(_orders_at_creation(history)), is_training
    )
    training = orders.where(is_training).withColumn(
        "is_lost", F.col("cancelled_at") < cutoff
    )

    # Additive smoothing keeps the odds finite if no order, or every order, was cancelled.
    feature_groups = training.groupBy("amount_level", "hour").agg(
        F.expr("(count_if(is_lost) + 1e-3) / (count(*) + 2e-3) AS label"),
        F.expr("count(*) AS weight"),
    )
    base_odds = F.exp(fit_linear(feature_groups, _FEATURES, "binomial"))

    # Decimal sums do not depend on row order, which keeps reruns deterministic.
    expected_cancellations = F.sum(
        (base_odds / (1 + base_odds)).cast("decimal(12, 10)")
    ).cast("double")
    user_factors = training.groupBy("user_id").agg(
        (
            (F.count_if("is_lost") + _USER_PRIOR)
            / (expected_cancellations + _USER_PRIOR)
        ).alias("user_factor")
    )
    orders_to_score = left_join_skewed(
        orders.where(~is_training), user_factors, "user_id"
    )
    return orders_to_score.withColumn(
        "odds", base_odds * F.expr("coalesce(user_factor, 1)")
    ).selectExpr(
        "order_id",
        "cancelled_at IS NOT NULL AS cancelled",
        "1 - 1 / (1 + odds) AS risk",
    )


def _orders_at_creation(history: DataFrame) -> DataFrame:
    """Return the fields of each created order's earliest creation event and the time of its first cancellation."""
    creation_sql = "struct(-unix_micros(event_time) AS earliness, amount, user_id, event_time AS created_at)"
    orders = (
        filter_timestamped_upserts(history)
        .where("status IN ('CREATED', 'CANCELLED')")
        .groupBy("order_id")
        .agg(
            F.expr(f"max(if(status = 'CREATED', {creation_sql}, NULL)) AS creation"),
            F.min(time_if_status("CANCELLED")).alias("cancelled_at"),
        )
    )
    created_orders = orders.where("creation IS NOT NULL").select(
        "order_id", "cancelled_at", "creation.*"
    )
    return created_orders.drop("earliness").withColumn(
        "hour", utc_hour_of_day("created_at")
    )
