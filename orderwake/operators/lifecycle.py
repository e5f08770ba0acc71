"""Order lifecycle analytics, from creation to delivery, computed from the history table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwake.functions.amounts import wide_decimal_sql
from orderwake.functions.events import (
    PRECEDENCE,
    STATUSES,
    is_delete,
    precedence_key,
    time_if_status,
)
from orderwake.functions.times import (
    SECOND,
    micros_between,
    utc_day,
    whole_units_between,
)
from orderwake.operators.events import (
    get_latest_events,
    filter_timestamped_events,
    filter_timestamped_upserts,
)
from orderwake.operators.hot_keys import with_key_totals
from orderwake.operators.slices import (
    SlicedWindowFunction,
    lag_value,
    slice_large_groups,
)

MILESTONES = {
    "created_at": "CREATED",
    "paid_at": "PAID",
    "shipped_at": "SHIPPING",
    "delivered_at": "DELIVERED",
    "cancelled_at": "CANCELLED",
}

STAGES = {
    "payment": ("created_at", "paid_at"),
    "dispatch": ("paid_at", "shipped_at"),
    "transit": ("shipped_at", "delivered_at"),
    "total": ("created_at", "delivered_at"),
}

FORWARD_TRANSITIONS = (
    ("CREATED", "PAID"),
    ("PAID", "SHIPPING"),
    ("SHIPPING", "DELIVERED"),
)


def compute_milestones(history: DataFrame) -> DataFrame:
    """Return when each order first reached each status, and whether it went from creation to delivery in sequence."""
    milestone_exprs = [
        F.min(time_if_status(status)).alias(name) for name, status in MILESTONES.items()
    ]
    orders = (
        filter_timestamped_upserts(history)
        .groupBy("order_id")
        .agg(*milestone_exprs, F.expr("max(event_time) AS last_event_at"))
    )
    is_in_sequence = (
        "created_at <= paid_at AND paid_at <= shipped_at AND shipped_at <= delivered_at"
    )
    return orders.selectExpr("*", f"({is_in_sequence}) IS TRUE AS is_complete")


def funnel_by_day(history: DataFrame) -> DataFrame:
    """Count the orders that reached each funnel step no earlier than the previous step, per creation day.

    The sequence is checked from both ends instead of step by step: an order counts as delivered if its last
    shipping event up to its last delivery is no earlier than its first payment since creation.
    """
    status_events = (
        filter_timestamped_upserts(history)
        .where(f"status IN {STATUSES}")
        .select("order_id", "status", "event_time")
    )
    with_time_bounds = with_key_totals(
        status_events,
        "order_id",
        created_at=F.min(time_if_status("CREATED")),
        last_delivery=F.max(time_if_status("DELIVERED")),
    )
    orders = (
        with_time_bounds.where("event_time >= created_at")
        .groupBy("order_id", "created_at")
        .agg(
            F.min(time_if_status("PAID")).alias("paid_at"),
            F.max(time_if_status("SHIPPING")).alias("last_shipping"),
            F.expr(
                "max(if(status = 'SHIPPING' AND event_time <= last_delivery, event_time, NULL)) AS last_arriving"
            ),
            F.expr("bool_or(status = 'CANCELLED') AS is_cancelled"),
        )
    )
    daily_counts = orders.groupBy(utc_day("created_at").alias("created_day")).agg(
        F.expr("count(*) AS created"),
        F.expr("count(paid_at) AS paid"),
        F.expr("count_if(last_shipping >= paid_at) AS shipped"),
        F.expr("count_if(last_arriving >= paid_at) AS delivered"),
        F.expr("count_if(is_cancelled) AS cancelled"),
    )
    return daily_counts.selectExpr("*", "delivered / created AS delivered_share")


def get_event_transitions(
    events: DataFrame, **window_functions: SlicedWindowFunction
) -> DataFrame:
    """Return each order's distinct events after the first, with the previous event (``before``) and extra window columns.

    Duplicates are adjacent in the sort order, so deduplication needs no extra shuffle.
    """
    with_previous_event = slice_large_groups(events, ["order_id"], PRECEDENCE).scan(
        before=lag_value(precedence_key()), **window_functions
    )
    return with_previous_event.where(F.col("before") != precedence_key())


def transitions(history: DataFrame) -> DataFrame:
    """Count transitions between each order's consecutive distinct events, by source and target status."""
    transition_stats = (
        get_event_transitions(filter_timestamped_upserts(history))
        .groupBy(F.expr("before.status AS from_status"), F.expr("status AS to_status"))
        .agg(
            F.expr("count(*) AS transitions"),
            F.expr("count(DISTINCT order_id) AS distinct_orders"),
            (F.avg(micros_between("before.event_time", "event_time")) / 1e6).alias(
                "mean_seconds"
            ),
        )
    )
    is_forward = " OR ".join(
        f"(from_status <=> '{source}' AND to_status <=> '{target}')"
        for source, target in FORWARD_TRANSITIONS
    )
    return transition_stats.selectExpr("*", f"{is_forward} AS is_forward_step")


def compute_stage_percentiles(
    history: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of each stage's duration, per start day.

    Percentiles are derived from a histogram of durations with one-second buckets, so its size
    is bounded by the longest duration rather than the number of orders.
    """
    stack_args = ", ".join(
        f"'{stage}', {start}, {end}" for stage, (start, end) in STAGES.items()
    )
    histogram = (
        compute_milestones(history)
        .selectExpr(f"stack({len(STAGES)}, {stack_args}) AS (stage, began, ended)")
        .where("ended >= began")
        .withColumns(
            {
                "start_day": utc_day("began"),
                "seconds": whole_units_between("began", "ended", SECOND),
            }
        )
        .groupBy("stage", "start_day", "seconds")
        .count()
    )
    cumulative_window = Window.partitionBy("stage", "start_day").orderBy("seconds")
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_columns = {
        "reached": F.sum("count").over(cumulative_window),
        "order_count": F.sum("count").over(unbounded_window),
    }
    return (
        histogram.withColumns(count_columns)
        .groupBy("stage", "start_day", "order_count")
        .agg(
            *(
                F.expr(
                    f"min(if(reached * 100 >= order_count * {p}, seconds, NULL)) AS p{p}_seconds"
                )
                for p in percentiles
            ),
            F.expr("max(seconds) AS max_seconds"),
        )
    )


def rank_top_payers(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` users by amount paid. Only an order's first payment counts, even if it is re-sent."""
    payments = (
        filter_timestamped_upserts(history)
        .where("status = 'PAID'")
        .groupBy("order_id")
        .agg(F.expr("min(struct(event_time, event_id, amount, user_id)) AS payment"))
        .select("payment.*")
        .where("user_id IS NOT NULL AND amount IS NOT NULL")
    )
    payers = payments.groupBy(utc_day("event_time").alias("paid_day"), "user_id").agg(
        F.expr("count(*) AS paid_orders"), F.expr("sum(amount) AS paid_amount")
    )
    # Spark pushes the rank limit down to each task before shuffling by day.
    rank = F.row_number().over(
        Window.partitionBy("paid_day").orderBy(F.desc("paid_amount"), "user_id")
    )
    ranked = payers.select(
        "paid_day", rank.alias("user_rank"), "user_id", "paid_orders", "paid_amount"
    )
    return ranked.where(f"user_rank <= {top_n}")


def compute_daily_balances(history: DataFrame) -> DataFrame:
    """Compute end-of-day live order counts and amounts per status for each day with ingested rows.

    Balances are running sums of deltas, which avoids repeating each order for every day. An order's last
    event of a day is added to its status's balance that day and subtracted on the order's next active day.
    """
    end_of_day_events = get_latest_events(
        filter_timestamped_events(history),
        per=["order_id", utc_day("event_time").alias("day")],
    )
    status_intervals = end_of_day_events.withColumn(
        "until", F.lead("day").over(Window.partitionBy("order_id").orderBy("day"))
    )
    daily_deltas = (
        status_intervals.where(~is_delete())
        .selectExpr(
            "status", "amount", "stack(2, day, 1, until, -1) AS (moved_on, sign)"
        )
        .where("moved_on IS NOT NULL")
        .groupBy("status", "moved_on")
        .agg(
            F.expr("sum(sign) AS live_orders"),
            F.expr("sum(if(amount IS NULL, 0, sign)) AS priced_orders"),
            F.expr(f"sum(sign * {wide_decimal_sql('amount')}) AS total_amount"),
        )
    )
    status_window = Window.partitionBy("status").orderBy("moved_on")
    running_totals = {
        name: F.sum(name).over(status_window)
        for name in ("live_orders", "priced_orders", "total_amount")
    }
    report_days = (
        history.select(utc_day("ingest_time").alias("day"))
        .distinct()
        .agg(F.collect_list("day"))
        .scalar()
    )
    return (
        daily_deltas.withColumns(
            running_totals | {"until": F.lead("moved_on").over(status_window)}
        )
        .where("live_orders > 0")
        .withColumn("report_days", report_days)
        .selectExpr(
            "explode(filter(report_days, day -> day >= moved_on AND (day >= until) IS NOT TRUE)) AS report_day",
            "status",
            "live_orders",
            "if(priced_orders > 0, bigint(total_amount), NULL) AS total_amount",
        )
    )


def compute_cohort_retention(history: DataFrame) -> DataFrame:
    """Compute daily retention and order totals for user cohorts defined by first order day.

    Orders are pre-aggregated by user and day to limit skew: each user adds at most one row per day to the window.
    """
    creation_events = (
        filter_timestamped_upserts(history)
        .where("status = 'CREATED'")
        .groupBy("order_id")
        .agg(F.expr("min(struct(event_time, event_id, amount, user_id)) AS creation"))
        .select("creation.*")
        .where("user_id IS NOT NULL")
    )
    daily_user_totals = creation_events.groupBy(
        "user_id", utc_day("event_time").alias("day")
    ).agg(
        F.expr("count(*) AS orders"),
        F.expr(f"sum({wide_decimal_sql('amount')}) AS amount"),
    )
    cohorts = (
        daily_user_totals.withColumn(
            "cohort_day", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_since"))
        .agg(
            F.expr("count(*) AS active_users"),
            F.expr("sum(orders) AS order_count"),
            F.expr("bigint(sum(amount)) AS total_amount"),
        )
    )
    with_cohort_size = cohorts.selectExpr(
        "cohort_day",
        "days_since",
        "max(active_users) OVER (PARTITION BY cohort_day) AS cohort_users",
        "* EXCEPT (cohort_day, days_since)",
    )
    return with_cohort_size.selectExpr("*", "active_users / cohort_users AS retention")
