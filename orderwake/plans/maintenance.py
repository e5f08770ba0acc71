"""Run compaction on copies of the exported tables, or plan it from the exported file list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwake.functions.events import REQUIRED_FIELDS
from orderwake.functions.times import utc_day
from orderwake.jobs.daily import maintain_tables
from orderwake.operators import files
from orderwake.operators.codec import decode_fields
from orderwake.operators.events import filter_valid_events
from orderwake.plans.export import ExportReader, Sandbox
from orderwake.plans.feeding import deliveries, write_hourly_files
from orderwake.schemas import HISTORY, STATE
from orderwake.session import checkpoint_dataframe
from orderwake.sources.tables import open_table
from orderwake.streaming.appends import start_history_append


def daily_table_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maintenance report for history and state tables written as hourly files to mimic streaming output."""
    sandbox = Sandbox(spark, data_dir)
    table_locations = {
        "orders_bronze": write_hourly_files(
            sandbox.history(), "ingest_time", HISTORY, sandbox.at("history")
        ),
        "orders_current": write_hourly_files(
            sandbox.state(), "updated_at", STATE, sandbox.at("state")
        ),
    }
    return maintain_tables(spark, table_locations)


def compact_during_ingest(
    spark: SparkSession, data_dir: str, target_bytes: int = 32 * 1024 * 1024
) -> DataFrame:
    """Compact the history concurrently with each daily append and return its daily totals.

    The target file size is small to limit the impact of rewrites on the stream. The daily
    maintenance job compacts these files further.
    """
    sandbox = Sandbox(spark, data_dir)
    table = open_table(spark, sandbox.history_copy)
    with deliveries(sandbox) as feeder:
        for _ in feeder.daily():
            rewrites = table.start_compaction(target_bytes)
            start_history_append(
                spark, feeder.subscription, sandbox.history_copy
            ).awaitTermination()
            table.finish_compaction(rewrites)
    return (
        table.read()
        .groupBy(utc_day("event_time").alias("event_day"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT order_id) AS distinct_orders"),
            F.expr("sum(amount) AS total_amount"),
        )
    )


def table_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file, row and byte counts per table from the exported file list."""
    return files.file_totals(ExportReader(spark, data_dir).file_list(), "table_name")


def compaction_plan(
    spark: SparkSession, data_dir: str, target_bytes: int = 65_536
) -> DataFrame:
    """Assign small files to compaction groups, preserving commit order."""
    return files.plan_compaction_groups(
        ExportReader(spark, data_dir).file_list(), target_bytes
    )


def merge_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders awaiting the next merge that fall within each state file's order ID bounds."""
    export = ExportReader(spark, data_dir)
    pending_ids = (
        filter_valid_events(decode_fields(export.messages(), *REQUIRED_FIELDS))
        .select("order_id")
        .distinct()
    )
    return files.count_orders_within_bounds(
        export.file_list().where("table_name = 'orders_current'"),
        checkpoint_dataframe(pending_ids),
    )
