"""Order lifecycle reports built from the exported history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwake.operators import lifecycle
from orderwake.plans.export import ExportReader


def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time each order was first created, paid, shipped, delivered and cancelled."""
    return lifecycle.compute_milestones(ExportReader(spark, data_dir).history())


def order_funnel_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that were paid, shipped, delivered or cancelled, by creation day."""
    return lifecycle.funnel_by_day(ExportReader(spark, data_dir).history())


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean duration of each status transition."""
    return lifecycle.transitions(ExportReader(spark, data_dir).history_with_row_ids())


def stage_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily percentiles of the time to payment, dispatch and delivery."""
    return lifecycle.compute_stage_percentiles(ExportReader(spark, data_dir).history())


def top_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by amount paid for each day."""
    return lifecycle.rank_top_payers(ExportReader(spark, data_dir).history())


def daily_status_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day count and total amount of non-deleted orders per status."""
    return lifecycle.compute_daily_balances(ExportReader(spark, data_dir).history())


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily repeat-order retention for user cohorts defined by first order date."""
    return lifecycle.compute_cohort_retention(ExportReader(spark, data_dir).history())
