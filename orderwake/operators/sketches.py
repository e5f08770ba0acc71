"""Approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwake.functions.times import (
    HOUR,
    MILLISECOND,
    floor_time,
    utc_day,
    whole_units_between,
)

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
_HLL_BITS = 15

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000

# Frequency sketches are merged in this many groups before the final merge.
_MERGE_GROUPS = 256


def build_daily_sketches(history: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of distinct orders and users per event day."""
    # The sketch ignores empty strings, so prefix user ids to ensure an empty id is counted.
    return (
        history.where("event_time IS NOT NULL")
        .groupBy(utc_day("event_time").alias("event_day"))
        .agg(
            F.expr("count(*) AS event_count"),
            F.expr(f"hll_sketch_agg(order_id, {_HLL_BITS}) AS orders"),
            F.expr(f"hll_sketch_agg(concat('u', user_id), {_HLL_BITS}) AS users"),
        )
    )


def estimate_daily_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and users per day, and distinct users over the trailing 7 days."""
    trailing_weeks = sketches.selectExpr("*", "explode(sequence(0, 6)) AS age").groupBy(
        F.expr("date_add(event_day, age) AS event_day")
    )
    estimates = trailing_weeks.agg(
        F.expr("max(event_count) FILTER (WHERE age = 0) AS event_count"),
        F.expr(
            "max(hll_sketch_estimate(orders)) FILTER (WHERE age = 0) AS approx_orders"
        ),
        F.expr(
            "max(hll_sketch_estimate(users)) FILTER (WHERE age = 0) AS approx_users"
        ),
        F.expr("hll_sketch_estimate(hll_union_agg(users)) AS approx_users_7d"),
    )
    return estimates.where("event_count IS NOT NULL")


def estimate_date_range_counts(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the row count and estimated distinct orders and users for an inclusive date range."""
    return sketches.where(F.col("event_day").between(first_day, last_day)).agg(
        F.expr("coalesce(sum(event_count), 0) AS event_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(orders)) AS approx_orders"),
        F.expr("hll_sketch_estimate(hll_union_agg(users)) AS approx_users"),
    )


def estimate_ingest_lag_quantiles(
    history: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute the maximum and approximate percentiles of ingestion lag (ms) per ingestion hour."""
    lags = history.where("event_time IS NOT NULL").select(
        floor_time("ingest_time", HOUR).alias("ingest_hour"),
        whole_units_between("event_time", "ingest_time", MILLISECOND).alias("lag_ms"),
    )
    hourly = lags.groupBy("ingest_hour").agg(
        F.expr("count(*) AS event_count"),
        F.expr("max(lag_ms) AS max_lag_ms"),
        F.percentile_approx(
            "lag_ms", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
        ).alias("lags"),
    )
    return hourly.selectExpr(
        "* EXCEPT (lags)",
        *(f"lags[{i}] AS p{p}_lag_ms" for i, p in enumerate(percentiles)),
    )


def find_hot_keys(
    events: DataFrame,
    fields: Sequence[str] = ("order_id", "user_id"),
    min_share: float = 0.01,
) -> DataFrame:
    """Find the values of each field that occur in at least ``min_share`` of all rows, in one pass.

    The sketch error is at most 10% of ``min_share`` and the reporting threshold is 75% of it,
    so no hot key is missed and no value below half of ``min_share`` is reported.
    """
    max_items_tracked = int(40 / min_share)
    top_k = int(2 / min_share)
    merge_group = F.expr(f"pmod(spark_partition_id(), {_MERGE_GROUPS})")
    stack_args = ", ".join(f"'{name}', string({name})" for name in fields)
    partial_sketches = (
        events.withColumn("merge_group", merge_group)
        .selectExpr(
            "merge_group",
            f"stack({len(fields)}, {stack_args}) AS (key_field, key_value)",
        )
        .groupBy("key_field", "merge_group")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(
                f"approx_top_k_accumulate(key_value, {max_items_tracked}) AS sketch"
            ),
        )
    )
    merged = partial_sketches.groupBy("key_field").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k}) AS top"
        ),
    )
    return (
        merged.selectExpr(
            "key_field", "row_count", "inline(top) AS (key_value, approx_count)"
        )
        .where(
            f"key_value IS NOT NULL AND approx_count >= row_count * {0.75 * min_share}"
        )
        .drop("row_count")
    )
