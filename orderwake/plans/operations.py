"""Operational tasks run against sandbox copies of an export."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwake.functions.times import DAY
from orderwake.jobs.daily import TARGET_FILE_BYTES
from orderwake.jobs.erasure import erase_users
from orderwake.jobs.lag import report_lag
from orderwake.jobs.rollback import roll_back_period
from orderwake.plans.export import Sandbox
from orderwake.plans.feeding import deliveries, write_hourly_files
from orderwake.schemas import STATE, TableSpec
from orderwake.sources.tables import open_table, store
from orderwake.streaming.ingest import start_ingest
from orderwake.streaming.windows import start_status_metrics

BAD_DAY = datetime(2025, 3, 14, tzinfo=UTC)
INACTIVE_SINCE = datetime(2025, 3, 10, tzinfo=UTC)
METRICS_STOP = datetime(2025, 3, 19, tzinfo=UTC)
MAIN_STOP = datetime(2025, 3, 20, 12, tzinfo=UTC)

_SUMMARIES = TableSpec(
    {
        "batch_day": "date",
        "status": "string",
        "live_orders": "bigint",
        "total_amount": "bigint",
    }
)


def rollback_ingest_period(
    spark: SparkSession,
    data_dir: str,
    since: datetime = BAD_DAY,
    until: datetime = BAD_DAY + DAY,
) -> DataFrame:
    """Roll back the history rows ingested in a period and return the outcome for each affected order."""
    sandbox = Sandbox(spark, data_dir)
    quarantine_locations = sandbox.at("withdrawn"), sandbox.at("resets")
    return roll_back_period(
        spark,
        sandbox.history_copy,
        sandbox.state_copy,
        *quarantine_locations,
        since,
        until,
    )


def erase_inactive_users(
    spark: SparkSession, data_dir: str, cutoff: datetime = INACTIVE_SINCE
) -> DataFrame:
    """Erase the IDs of inactive users and report affected rows and remaining users per table and day."""
    sandbox = Sandbox(spark, data_dir)
    return erase_users(
        spark,
        sandbox.history_copy,
        sandbox.state_copy,
        sandbox.path("orders_dlq"),
        cutoff,
        sandbox.at("erased"),
    )


def consumer_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag after the metrics and ingest jobs stop at different times while messages keep arriving."""
    sandbox = Sandbox(spark, data_dir)
    checkpoints = {name: sandbox.at(f"{name}-progress") for name in ("main", "metrics")}
    metrics_filter, ingest_filter = (
        _is_sent_before(sandbox.messages(), stop) for stop in (METRICS_STOP, MAIN_STOP)
    )
    with deliveries(sandbox) as feeder:
        ingest_subscription, metrics_subscription = (
            replace(feeder.subscription, progress=path) for path in checkpoints.values()
        )
        feeder.deliver(metrics_filter)
        start_status_metrics(
            spark, metrics_subscription, sandbox.at("metrics")
        ).awaitTermination()
        feeder.deliver(ingest_filter & ~metrics_filter)
        start_ingest(
            spark,
            ingest_subscription,
            *map(sandbox.at, ("history", "state", "dead-letters")),
        ).awaitTermination()
        feeder.deliver(~ingest_filter)
        return store(
            report_lag(spark, ingest_subscription.source, checkpoints),
            sandbox.at("lag"),
        )


def concurrent_state_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state totals after each daily merge, run concurrently with compaction from another session."""
    sandbox = Sandbox(spark, data_dir)
    state_location = write_hourly_files(
        sandbox.state(), "updated_at", STATE, sandbox.at("state")
    )
    compactor = open_table(spark.newSession(), state_location)
    summary_table = open_table(spark, sandbox.at("summaries"), _SUMMARIES)
    agg_exprs = F.expr("count(*) AS live_orders"), F.expr("sum(amount) AS total_amount")
    with deliveries(sandbox) as feeder:
        for day in feeder.daily():
            rewrites = compactor.start_compaction(TARGET_FILE_BYTES)
            start_ingest(
                spark,
                feeder.subscription,
                sandbox.at("history"),
                state_location,
                sandbox.at("dead-letters"),
            ).awaitTermination()
            compactor.finish_compaction(rewrites)
            summary_df = sandbox.read("state").groupBy("status").agg(*agg_exprs)
            summary_table.append(
                summary_df.withColumn("batch_day", F.lit(date.fromisoformat(day)))
            )
    return summary_table.read()


def _is_sent_before(messages: DataFrame, time: datetime) -> Column:
    """Build a predicate for messages at or below the highest offset their partition received before ``time``."""
    max_offsets = (
        messages.where(F.col("broker_time") < time)
        .groupBy("partition_id")
        .agg(F.max("msg_offset"))
        .collect()
    )
    offset_map = F.create_map(
        *(F.lit(value).cast("bigint") for row in max_offsets for value in row)
    ).cast("map<bigint, bigint>")
    return (F.col("msg_offset") <= offset_map[F.col("partition_id")]).eqNullSafe(True)
