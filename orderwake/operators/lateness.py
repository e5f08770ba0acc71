"""Measure late-arriving events in the history and their impact on the state and metrics tables.

Rows with the same ``ingest_time`` belong to the same micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwake.functions.amounts import wide_decimal_sql
from orderwake.functions.events import is_delete
from orderwake.functions.times import (
    MINUTE,
    SECOND,
    floor_time,
    to_micros,
    micros_between,
    shift_time,
    utc_day,
    whole_units_between,
)
from orderwake.operators.events import filter_timestamped_events
from orderwake.operators.metrics import ALLOWED_LATENESS, WINDOW
from orderwake.operators.slices import (
    SlicedRows,
    max_preceding,
    lag_value,
    slice_by,
    slice_large_groups,
)
from orderwake.schemas import WINDOW_COLUMNS
from orderwake.session import checkpoint_dataframe

CANDIDATE_DELAY_MINUTES = (1, 5, 10, 30, 60, 360, 1440)

# How often a supervisor is expected to check whether the main job is down.
HEALTH_CHECK_INTERVAL = 5 * MINUTE

# Maximum number of stalls whose end times are broadcast when looking up their catch-up batches.
_MAX_BROADCAST_PAUSES = 1_000_000


def overtaken_events(history: DataFrame) -> DataFrame:
    """Return out-of-order events: those ingested after a newer event for the same order.

    ``newest_seen`` is the latest event time already ingested for that order. ``after_delete`` flags
    events that arrived after a newer delete, which the merge may insert as a new order.
    """
    output_columns = ("order_id", "event_id", "op", "event_time", "ingest_time")
    # Rows within a batch are sorted by event time, so they are never out of order relative to each other.
    with_running_max = slice_large_groups(
        filter_timestamped_events(history), ["order_id"], ["ingest_time", "event_time"]
    ).scan(
        newest_seen=max_preceding("event_time"),
        newest_delete=max_preceding(F.when(is_delete(), F.col("event_time"))),
    )
    return with_running_max.where("newest_seen > event_time").selectExpr(
        *output_columns,
        "newest_seen",
        "(newest_delete > event_time) IS TRUE AS after_delete",
    )


def find_ingest_stalls(
    history: DataFrame, stall_threshold: timedelta = HEALTH_CHECK_INTERVAL
) -> DataFrame:
    """Find gaps between batches longer than ``stall_threshold``, each with the size of its catch-up batch."""
    gaps = _slice_in_commit_order(history.select("ingest_time").distinct()).scan(
        stall_start=lag_value("ingest_time")
    )
    stalls = checkpoint_dataframe(
        gaps.where(
            micros_between("stall_start", "ingest_time") > to_micros(stall_threshold)
        )
    )
    stall_ends = stalls.select("ingest_time")
    catch_up_batches = (
        history.join(
            (
                F.broadcast(stall_ends)
                if stall_ends.count() <= _MAX_BROADCAST_PAUSES
                else stall_ends
            ),
            "ingest_time",
            "semi",
        )
        .groupBy("ingest_time")
        .agg(
            F.expr("count(*) AS catch_up_rows"),
            F.expr("count(DISTINCT order_id) AS catch_up_orders"),
        )
    )
    return stalls.join(catch_up_batches, "ingest_time").select(
        "stall_start",
        F.expr("ingest_time AS stall_end"),
        whole_units_between("stall_start", "ingest_time", SECOND).alias(
            "stall_seconds"
        ),
        "catch_up_rows",
        "catch_up_orders",
    )


def evaluate_watermark_delays(
    history: DataFrame, delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES
) -> DataFrame:
    """Report how much of the history the metrics stream would have dropped under each watermark delay."""
    batch_window_totals = _window_lateness_by_batch(history)
    per_window = batch_window_totals.groupBy("window_end").agg(
        F.expr("sum(events) AS events"),
        *(
            F.expr(f"sum(if(minutes_overdue >= {delay}, {name}, 0)) AS {name}_{delay}")
            for delay in delay_minutes
            for name in ("events", "amount")
        ),
    )
    outcomes_sql = ", ".join(
        f"""struct(
            {delay} AS delay_minutes,
            coalesce(sum(events_{delay}), 0) AS dropped_events,
            coalesce(bigint(sum(amount_{delay})), 0) AS dropped_amount,
            count_if(events_{delay} > 0) AS affected_windows,
            sum(events_{delay}) / sum(events) AS dropped_share)"""
        for delay in delay_minutes
    )
    return per_window.agg(F.expr(f"array({outcomes_sql}) AS outcomes")).selectExpr(
        "inline(outcomes)"
    )


def streamed_and_full_metrics(
    history: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return the streamed totals (on-time events only) and fully recomputed totals per window and status."""
    is_on_time = f"(micros_overdue >= {to_micros(allowed_lateness)}) IS NOT TRUE"
    return (
        _window_lateness_by_batch(history, "status")
        .groupBy(*WINDOW_COLUMNS)
        .agg(
            F.expr(f"sum(if({is_on_time}, events, 0)) AS streamed_count"),
            F.expr(f"bigint(sum(if({is_on_time}, amount, NULL))) AS streamed_amount"),
            F.expr("sum(events) AS order_count"),
            F.expr("bigint(sum(amount)) AS total_amount"),
        )
    )


def select_streamed_metrics(metrics: DataFrame) -> DataFrame:
    """Select the rows the stream wrote to the metrics table from the output of ``streamed_and_full_metrics``."""
    streamed = metrics.where("streamed_count > 0")
    return streamed.selectExpr(
        *WINDOW_COLUMNS,
        "streamed_count AS order_count",
        "streamed_amount AS total_amount",
    )


def _window_lateness_by_batch(history: DataFrame, *group_columns: str) -> DataFrame:
    """Return totals per batch and window, with lateness as earlier batches' max event time minus the window end."""
    events = history.where("event_time IS NOT NULL")
    batches = events.groupBy("ingest_time").agg(F.expr("max(event_time) AS newest"))
    high_water_marks = _slice_in_commit_order(batches).scan(
        high_mark=max_preceding("newest")
    )
    batch_window_totals = events.groupBy(
        "ingest_time",
        floor_time("event_time", WINDOW).alias("window_start"),
        *group_columns,
    ).agg(
        F.expr("count(*) AS events"),
        F.expr(f"sum({wide_decimal_sql('amount')}) AS amount"),
    )
    lateness_columns = {
        "micros_overdue": micros_between("window_end", "high_mark"),
        "minutes_overdue": whole_units_between("window_end", "high_mark", MINUTE),
    }
    with_window_end = batch_window_totals.withColumn(
        "window_end", shift_time("window_start", WINDOW)
    )
    return with_window_end.join(high_water_marks, "ingest_time").withColumns(
        lateness_columns
    )


def _slice_in_commit_order(batches: DataFrame) -> SlicedRows:
    return slice_by(batches, [], ["ingest_time"], utc_day("ingest_time"))
