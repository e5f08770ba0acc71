"""Status metrics computed in batch from the exported history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwake.jobs.metrics import apply_corrections, backfill_metrics
from orderwake.operators import lateness, metrics
from orderwake.plans.export import ExportReader, Sandbox
from orderwake.schemas import METRICS
from orderwake.session import checkpoint_dataframe
from orderwake.sources.tables import open_table


def window_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 5-minute window metrics for the full history, partitioned by day."""
    sandbox = Sandbox(spark, data_dir)
    return backfill_metrics(spark, sandbox.history_copy, sandbox.at("metrics"))


def metrics_late_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate a simulated streaming metrics table to include late events and return the corrections."""
    sandbox = Sandbox(spark, data_dir)
    comparison_df = checkpoint_dataframe(
        lateness.streamed_and_full_metrics(sandbox.history())
    )
    table = open_table(spark, sandbox.at("metrics"), METRICS)
    table.append(lateness.select_streamed_metrics(comparison_df))
    return apply_corrections(table, comparison_df)


def metrics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up event counts, distinct orders and amounts by hour, day and overall, with status subtotals."""
    return metrics.compute_rollup(ExportReader(spark, data_dir).history())


def metrics_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly event counts per status, flagging anomalies against the hour-of-day baseline."""
    return metrics.detect_hourly_anomalies(ExportReader(spark, data_dir).history())


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much late data the metrics job would drop at watermark delays from one minute to one day."""
    return lateness.evaluate_watermark_delays(ExportReader(spark, data_dir).history())
