"""Daily scheduled jobs: incremental load with validation, and table maintenance."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwake.operators.files import file_totals
from orderwake.session import fast_listing_settings
from orderwake.sources.tables import Table, open_table, read_table
from orderwake.sources.topics import open_topic
from orderwake.streaming.ingest import start_ingest
from orderwake.streaming.subscription import Subscription, await_all, running
from orderwake.streaming.windows import start_status_metrics

TARGET_FILE_BYTES = 512 * 1024 * 1024


class CheckFailed(RuntimeError):
    """Raised when a run completes but its output fails validation."""


def check_not_empty(spark: SparkSession, table: str) -> None:
    """Raise if the table is unreadable or empty."""
    if read_table(spark, table).isEmpty():
        raise CheckFailed(f"the table at {table} is empty")


def load_and_check(
    spark: SparkSession,
    subscription: Subscription,
    history: str,
    state: str,
    dead_letters: str,
    metrics: str,
) -> DataFrame:
    """Run the ingest and metrics jobs on all available messages, and return each output's row count.

    No table is created if the source is missing, or if the dead-letter topic is missing and cannot be created.
    The run fails if the state table is empty afterwards.
    """
    open_topic(spark, subscription.source).check_exists()
    open_topic(spark, dead_letters).create()

    def build_subscription(job_name: str) -> Subscription:
        return replace(
            subscription, progress=f"{subscription.progress}/{job_name}", interval=None
        )

    with (
        running(
            start_ingest(
                spark, build_subscription("ingest"), history, state, dead_letters
            )
        ) as ingest_query,
        running(
            start_status_metrics(spark, build_subscription("metrics"), metrics)
        ) as metrics_query,
    ):
        await_all(ingest_query, metrics_query)
    check_not_empty(spark, state)

    outputs = {
        "history": read_table(spark, history),
        "dead_letters": open_topic(spark, dead_letters).read(),
        "state": read_table(spark, state),
        "metrics": read_table(spark, metrics),
    }
    counts = [
        df.selectExpr(f"'{name}' AS output_name", "count(*) AS row_count")
        for name, df in outputs.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def maintain_tables(
    spark: SparkSession,
    tables: Mapping[str, str],
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact each table in turn, and report its file count before and its file, row and byte counts after."""
    with fast_listing_settings(spark):
        reports = [
            _compact(open_table(spark, location), name, target_bytes)
            for name, location in tables.items()
        ]
    return reduce(DataFrame.unionByName, reports)


def _compact(table: Table, name: str, target_bytes: int) -> DataFrame:
    files_before = table.file_count()
    table.compact(target_bytes)
    literal_cols = F.lit(name).alias("table_name"), F.lit(files_before).cast(
        "bigint"
    ).alias("files_before")
    return file_totals(table.files()).select(*literal_cols, "*")
