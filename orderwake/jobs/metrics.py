"""Batch jobs for the metrics table, which is also written by the metrics stream."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwake.functions.times import DAY, utc_day
from orderwake.operators.codec import decode
from orderwake.operators.lateness import streamed_and_full_metrics
from orderwake.operators.metrics import compute_window_metrics
from orderwake.schemas import HISTORY, METRICS
from orderwake.session import checkpoint_dataframe
from orderwake.sources.tables import Table, open_table, read_table
from orderwake.sources.topics import open_topic


def read_metrics(
    spark: SparkSession, metrics: str, first_day: date, last_day: date
) -> DataFrame:
    """Read the stored windows for a date range without scanning other days."""
    days = [
        first_day + offset * DAY for offset in range((last_day - first_day).days + 1)
    ]
    return open_table(spark, metrics, METRICS).read_days(days)


def backfill_metrics(spark: SparkSession, history: str, metrics: str) -> DataFrame:
    """Recompute the metrics from the history, overwriting only the days present in it."""
    table = open_table(spark, metrics, METRICS)
    table.replace_days(compute_window_metrics(read_table(spark, history)))
    return table.read()


def restate_late_events(
    spark: SparkSession, history: str, metrics: str, dead_letters: str | None = None
) -> DataFrame:
    """Restate the windows that missed late-arriving events, and return the corrections.

    The metrics also count invalid messages, so pass either the landing table as ``history``, or the ingest job's
    history together with its ``dead_letters``. Run this after the metrics job has caught up.
    """
    events_df = read_table(spark, history).select(*HISTORY.columns)
    if dead_letters:
        dlq_df = decode(open_topic(spark, dead_letters).read(), HISTORY.columns)
        events_df = events_df.unionByName(dlq_df.select(*HISTORY.columns))
    return apply_corrections(
        open_table(spark, metrics, METRICS),
        checkpoint_dataframe(streamed_and_full_metrics(events_df)),
    )


def apply_corrections(metrics: Table, recomputed_df: DataFrame) -> DataFrame:
    """Upsert the full count of each window that the stream undercounted, and return those windows.

    Corrections are totals rather than increments, so applying them is idempotent. Only affected days are read.
    If a correction would lower a stored count, the recount is missing events, so this raises without writing.
    """
    corrections_df = recomputed_df.where("order_count > streamed_count")
    new_df = corrections_df.select(*METRICS.columns).alias("new")
    join_condition = F.expr(
        "old.window_start = new.window_start AND old.status <=> new.status"
    )

    def merge_corrections(existing_df: DataFrame) -> DataFrame:
        old_df = existing_df.alias("old")
        if not old_df.join(
            new_df, join_condition & F.expr("new.order_count < old.order_count")
        ).isEmpty():
            raise ValueError(
                "the recount lacks events that the stream has counted; include the dead letters"
            )
        return old_df.join(new_df, join_condition, "anti").unionByName(new_df)

    if days := [
        day
        for (day,) in corrections_df.select(utc_day("window_start"))
        .distinct()
        .collect()
    ]:
        metrics.revise_days(days, merge_corrections)
    return corrections_df
