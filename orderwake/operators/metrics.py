"""Event counts and amounts aggregated by event-time period and status.

Events are counted as received, including duplicates, deletes and events without ids.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwake.functions.bitsets import bit_mask, word_index
from orderwake.functions.events import STATUSES
from orderwake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_interval_string,
    floor_time,
    utc_hour_of_day,
)

WINDOW = 5 * MINUTE

# How long after its end a window stays open for late events.
ALLOWED_LATENESS = 10 * MINUTE


def compute_window_metrics(
    events: DataFrame, size: timedelta = WINDOW, slide: timedelta | None = None
) -> DataFrame:
    """Compute the event count and total amount per epoch-aligned window and status (batch or streaming)."""
    window = F.window(
        "event_time", to_interval_string(size), to_interval_string(slide or size)
    )
    totals = events.groupBy(window, "status").agg(
        F.expr("count(*) AS order_count"), F.expr("sum(amount) AS total_amount")
    )
    return totals.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "* EXCEPT (window)"
    )


def compute_user_sessions(events: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize each user's events with an inactivity timeout of ``gap`` (batch or streaming)."""
    sessions = events.groupBy(
        "user_id", F.session_window("event_time", to_interval_string(gap))
    ).agg(
        F.expr("count(*) AS event_count"),
        F.expr("count_if(status = 'PAID') AS paid_events"),
        F.expr("sum(if(status = 'PAID', coalesce(amount, 0), 0)) AS paid_amount"),
    )
    return sessions.selectExpr(
        "user_id",
        "session_window.start AS session_start",
        "session_window.end AS session_end",
        "* EXCEPT (user_id, session_window)",
    )


def compute_rollup(history: DataFrame) -> DataFrame:
    """Compute hourly, daily and grand totals, per status and across all statuses.

    Distinct order counts are not additive across periods, so orders are tracked as bitsets, which
    can be merged into every coarser grain after a single pass over the events.
    """
    hourly = (
        history.where("event_time IS NOT NULL")
        .groupBy(
            floor_time("event_time", HOUR).alias("hour"),
            "status",
            word_index("order_id").alias("word"),
        )
        .agg(
            F.expr("count(*) AS event_count"),
            F.bit_or(bit_mask("order_id")).alias("orders"),
            F.expr("sum(amount) AS total_amount"),
        )
        .withColumn("day", floor_time("hour", DAY))
    )
    event_count = F.expr("sum(event_count) AS event_count")
    total_amount = F.expr("sum(total_amount) AS total_amount")
    grouping_sets = [
        ["word", *period, *status]
        for period in (["hour"], ["day"], [])
        for status in (["status"], [])
    ]
    merged = hourly.groupingSets(grouping_sets, "word", "hour", "day", "status").agg(
        F.expr("grouping(status) = 1 AS all_statuses"),
        event_count,
        F.expr("bit_or(orders) AS orders"),
        total_amount,
    )
    return merged.groupBy(
        F.expr(
            "CASE WHEN hour IS NOT NULL THEN 'hour' WHEN day IS NOT NULL THEN 'day' ELSE 'all' END AS grain"
        ),
        F.expr("coalesce(hour, day) AS period_start"),
        "all_statuses",
        "status",
    ).agg(
        event_count,
        F.expr("coalesce(sum(bit_count(orders)), 0) AS distinct_orders"),
        total_amount,
    )


def detect_hourly_anomalies(history: DataFrame, tolerance: float = 5.0) -> DataFrame:
    """Flag hourly event counts per status that deviate from the same hour across ingestion days.

    ``baseline`` is the median count and ``spread`` the median absolute deviation, so an outage does
    not skew the statistics it is compared against. Hours with no events are included.
    """
    hour_status_grid = (
        history.select(floor_time("ingest_time", DAY).alias("day"))
        .distinct()
        .selectExpr("day", "explode(sequence(0, 23)) AS hour")
        .selectExpr("timestamp_seconds(unix_seconds(day) + hour * 3600) AS hour_start")
        .selectExpr("hour_start", f"explode(array{STATUSES}) AS status")
    )
    counts = (
        history.where(f"status IN {STATUSES}")
        .groupBy(floor_time("event_time", HOUR).alias("hour_start"), "status")
        .count()
    )
    baseline_window = Window.partitionBy("status", "hour_of_day")
    deviation = F.expr("abs(event_count - baseline)")
    return (
        hour_status_grid.join(counts, ["hour_start", "status"], "left")
        .selectExpr("hour_start", "status", "coalesce(count, 0) AS event_count")
        .withColumn("hour_of_day", utc_hour_of_day("hour_start"))
        .withColumn("baseline", F.median("event_count").over(baseline_window))
        .withColumn("spread", F.median(deviation).over(baseline_window))
        .withColumn("is_anomaly", deviation > F.expr("greatest(spread, 1)") * tolerance)
        .drop("hour_of_day")
    )
