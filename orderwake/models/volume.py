"""Forecast the hourly volume of new orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwake.functions.times import DAY, HOUR, floor_time, utc_day, utc_hour_of_day
from orderwake.operators.events import filter_timestamped_upserts
from orderwake.session import checkpoint_dataframe

# Half-life of the exponential decay that down-weights older days.
_HALF_LIFE_DAYS = 28


def forecast_volume(
    history: DataFrame, cutoff: datetime, horizon_hours: int = 72
) -> DataFrame:
    """Forecast hourly orders starting at the cutoff, which must be a UTC midnight, using all earlier days.

    Each forecast is the weekday's average daily total times that hour's average share of daily volume.
    Returns ``hour_start``, ``forecast_orders`` and, for evaluation, ``actual_orders``.
    """
    if cutoff.timestamp() % DAY.total_seconds():
        raise ValueError(f"the cutoff must be a UTC midnight, got {cutoff}")
    hourly = _count_hourly_orders(history, cutoff, cutoff + horizon_hours * HOUR)
    training_orders = F.when(F.col("hour_start") < cutoff, F.col("actual_orders"))

    # A single partition is safe here: there is one row per hour, about 9,000 for a year of history.
    global_window = Window.partitionBy()
    day_window, hour_window, weekday_window = map(
        Window.partitionBy, ("day", "hour", "weekday")
    )
    calendar = hourly.coalesce(1).withColumns(
        {"day": utc_day("hour_start"), "hour": utc_hour_of_day("hour_start")}
    )
    totals = calendar.withColumns(
        {
            "weekday": F.weekday("day"),
            "day_total": F.sum(training_orders).over(day_window),
        }
    )

    # Exclude days with abnormally low volume from training: they predate the history or reflect an outage.
    median_day_total = F.percentile(
        "day_total", 0.5, F.zeroifnull(training_orders)
    ).over(global_window)
    observed = totals.withColumn(
        "observed", F.when(F.col("day_total") * 4 >= median_day_total, training_orders)
    )

    # Cap spikes such as flash sales, which are poor predictors of the same hour next week.
    upper_bound = F.median("observed").over(hour_window) * 2 + 5
    capped = observed.withColumn(
        "usual", F.when(F.isnotnull("observed"), F.least("observed", upper_bound))
    )

    training_day = F.when(F.isnotnull("usual"), F.col("day"))
    age_days = F.datediff(F.max(training_day).over(global_window), training_day)
    weighted = capped.withColumn("weight", F.pow(0.5, age_days / _HALF_LIFE_DAYS))
    global_mean, hour_mean, weekday_mean = (
        F.try_divide(
            F.sum(F.col("usual") * F.col("weight")).over(window),
            F.sum("weight").over(window),
        )
        for window in (global_window, hour_window, weekday_window)
    )
    forecast = F.zeroifnull(
        hour_mean * F.coalesce(F.try_divide(weekday_mean, global_mean), F.lit(1))
    )
    forecasts = weighted.select(
        "hour_start", "actual_orders", F.round(forecast, 6).alias("forecast_orders")
    )
    return forecasts.where(F.col("hour_start") >= cutoff)


def _count_hourly_orders(
    history: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count orders by hour of first creation, zero-filled from ``start`` to ``end`` and on earlier days with orders."""
    creation_events = filter_timestamped_upserts(history).where("status = 'CREATED'")
    orders = creation_events.groupBy("order_id").agg(
        F.expr("min(event_time) AS created_at")
    )
    counts = checkpoint_dataframe(
        orders.groupBy(floor_time("created_at", HOUR).alias("hour_start")).count()
    )
    forecast_hour_starts = history.sparkSession.range(
        int(start.timestamp()), int(end.timestamp()), 3600, numPartitions=1
    )
    days = counts.where(F.col("hour_start") < start).select(
        F.unix_seconds(floor_time("hour_start", DAY)).alias("day")
    )
    training_hour_starts = days.distinct().selectExpr(
        "explode(sequence(day, day + 23 * 3600, 3600))"
    )
    time_spine = forecast_hour_starts.union(training_hour_starts).selectExpr(
        "timestamp_seconds(id) AS hour_start"
    )
    return time_spine.join(counts, "hour_start", "left").selectExpr(
        "hour_start", "coalesce(count, 0) AS actual_orders"
    )
