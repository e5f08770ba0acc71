"""Sketches, samples and predictions from an export."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from orderwake.jobs.history import sample_orders, sketch_history
from orderwake.models.cancellation import predict_cancellation_risk
from orderwake.models.delivery import predict_transit_times
from orderwake.models.outcomes import compute_outcome_probabilities
from orderwake.models.segments import segment_users
from orderwake.models.volume import forecast_volume
from orderwake.operators import sketches
from orderwake.operators.codec import decode_fields
from orderwake.plans.export import ExportReader, Sandbox

# Each model is trained on events before its cutoff and predicts from the cutoff onwards.
DELIVERY_CUTOFF = datetime(2025, 3, 12, tzinfo=UTC)
CANCELLATION_CUTOFF = datetime(2025, 3, 13, tzinfo=UTC)
VOLUME_CUTOFF = datetime(2025, 3, 14, tzinfo=UTC)


def approx_distinct_orders_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and users per day, and distinct users over the trailing 7 days."""
    sandbox = Sandbox(spark, data_dir)
    return sketch_history(spark, sandbox.history_copy, sandbox.at("sketches"))


def approx_ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail ingestion lag per hour."""
    return sketches.estimate_ingest_lag_quantiles(
        ExportReader(spark, data_dir).history()
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders and users that account for about 1% or more of the messages."""
    return sketches.find_hot_keys(
        decode_fields(ExportReader(spark, data_dir).messages(), "order_id", "user_id")
    )


def sample_order_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of the orders and copy their history and state rows for development use."""
    sandbox = Sandbox(spark, data_dir)
    return sample_orders(
        spark,
        sandbox.history_copy,
        sandbox.state_copy,
        sandbox.at("sampled-history"),
        sandbox.at("sampled-state"),
    )


def status_outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that an order in each status is eventually delivered, cancelled or deleted."""
    return compute_outcome_probabilities(
        ExportReader(spark, data_dir).history_with_row_ids()
    )


def cancellation_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CANCELLATION_CUTOFF
) -> DataFrame:
    """Predict the cancellation probability of each order created at or after the cutoff."""
    return predict_cancellation_risk(ExportReader(spark, data_dir).history(), cutoff)


def delivery_time_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DELIVERY_CUTOFF
) -> DataFrame:
    """Predict the transit time in hours of each order shipped at or after the cutoff."""
    return predict_transit_times(ExportReader(spark, data_dir).history(), cutoff)


def order_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = VOLUME_CUTOFF
) -> DataFrame:
    """Return the forecast and actual number of new orders for each of the 72 hours from the cutoff."""
    return forecast_volume(ExportReader(spark, data_dir).history(), cutoff)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of five segments based on ordering behaviour."""
    return segment_users(ExportReader(spark, data_dir).state())
