"""Streaming aggregations that append each window once, after the watermark passes its end.

Open windows are kept in Spark's state store and survive restarts. Events for a closed window are
dropped; ``jobs.metrics.restate_late_events`` can backfill them.

``state_partitions`` cannot change after the first run, and every partition is checkpointed in every batch.
It defaults to the session's ``spark.sql.shuffle.partitions`` if set, otherwise one per core.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderwake.functions.times import HOUR, MINUTE, to_interval_string, shift_time
from orderwake.operators.codec import decode_fields
from orderwake.operators.metrics import (
    ALLOWED_LATENESS,
    WINDOW,
    compute_user_sessions,
    compute_window_metrics,
)
from orderwake.schemas import METRICS, WINDOW_COLUMNS, TableSpec
from orderwake.session import changed_settings
from orderwake.sources.commits import Batch
from orderwake.sources.tables import open_table
from orderwake.streaming.subscription import Subscription

SLIDING_METRICS = TableSpec(
    WINDOW_COLUMNS | {"event_count": "bigint", "total_amount": "bigint"},
    day_of="window_start",
)

SESSIONS = TableSpec(
    {
        "user_id": "string",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "event_count": "bigint",
        "paid_events": "bigint",
        "paid_amount": "bigint",
    },
    day_of="session_start",
)

# Merge sessions within each partition first to avoid shuffling every event of a high-volume user.
# Session state grows with the number of users, so keep it on disk in RocksDB rather than on the heap.
_SESSION_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_EVENT_TIME_SHIFT = timedelta(days=730_485)


def start_status_metrics(
    spark: SparkSession,
    subscription: Subscription,
    output: str,
    size: timedelta = WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Aggregate event counts and amounts per window and status, over both valid and invalid messages."""
    events = decode_fields(
        subscription.messages(spark), "event_time", "status", "amount"
    )
    metrics = _aggregate_with_watermark(
        events, lambda df: compute_window_metrics(df, size), lateness, size
    )
    return _start_append_query(subscription, metrics, output, METRICS, state_partitions)


def start_sliding_metrics(
    spark: SparkSession,
    subscription: Subscription,
    output: str,
    size: timedelta = HOUR,
    slide: timedelta = WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Aggregate event counts and amounts per status over a sliding window that advances by ``slide``."""
    events = decode_fields(
        subscription.messages(spark), "event_time", "status", "amount"
    )
    metrics = _aggregate_with_watermark(
        events, lambda df: compute_window_metrics(df, size, slide), lateness, slide
    )
    renamed = metrics.withColumnRenamed("order_count", "event_count")
    return _start_append_query(
        subscription, renamed, output, SLIDING_METRICS, state_partitions
    )


def start_user_sessions(
    spark: SparkSession,
    subscription: Subscription,
    output: str,
    gap: timedelta = 30 * MINUTE,
    lateness: timedelta = ALLOWED_LATENESS,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Sessionize each user's CREATED and PAID events, closing a session after ``gap`` of inactivity."""
    events = decode_fields(
        subscription.messages(spark), "event_time", "status", "amount", "user_id"
    )
    user_events = events.where("user_id IS NOT NULL AND status IN ('CREATED', 'PAID')")
    sessions = _aggregate_with_watermark(
        user_events, lambda df: compute_user_sessions(df, gap), lateness, gap
    )
    return _start_append_query(
        subscription.preferring(_SESSION_SETTINGS),
        sessions,
        output,
        SESSIONS,
        state_partitions,
    )


def _aggregate_with_watermark(
    events: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    lateness: timedelta,
    step: timedelta,
) -> DataFrame:
    """Apply a windowed aggregation with a watermark on ``event_time``.

    Spark's watermark starts at the Unix epoch, so even the first batch would drop events from a producer
    whose clock has reset to just before 1970. To avoid this, timestamps are shifted forward 2000 years,
    in whole window steps, during aggregation. Spark's progress reports therefore show 4025 for 2025;
    each batch's unshifted times are reported in the observed metrics under ``event_time``.
    """
    time_shift = step * math.ceil(_EVENT_TIME_SHIFT / step)
    time_metrics = F.max("event_time").alias("newest"), F.max(
        shift_time("event_time", -lateness)
    ).alias("watermark")
    observed = events.where("event_time IS NOT NULL").observe(
        "event_time", *time_metrics
    )
    shifted = observed.withColumn("event_time", shift_time("event_time", time_shift))
    windows = aggregate(
        shifted.withWatermark("event_time", to_interval_string(lateness))
    )
    return windows.withColumns(
        {
            name: shift_time(name, -time_shift)
            for name, dtype in windows.dtypes
            if dtype == "timestamp"
        }
    )


def _start_append_query(
    subscription: Subscription,
    windows: DataFrame,
    output: str,
    spec: TableSpec,
    state_partitions: int | None,
) -> StreamingQuery:
    table = open_table(windows.sparkSession, output, spec)

    def process_batch(closed_windows: DataFrame, batch: Batch) -> None:
        if table.holds(batch):
            # The batch is already committed, but it must still be evaluated for the state store to advance.
            closed_windows.write.format("noop").mode("append").save()
        else:
            table.append(closed_windows, batch)

    spark = windows.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = (
        state_partitions
        or spark.conf.get(conf_key, None)
        or spark.sparkContext.defaultParallelism
    )
    with changed_settings(spark, {conf_key: str(num_partitions)}):
        return subscription.run(windows, process_batch)
