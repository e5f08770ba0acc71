"""Consumer lag reporting for the streaming jobs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwake.functions.times import SECOND, whole_units_between
from orderwake.sources.topics import open_topic
from orderwake.streaming.subscription import Subscription


def report_lag(spark: SparkSession, source: str, jobs: Mapping[str, str]) -> DataFrame:
    """Report consumer lag in messages, bytes and seconds per job and partition.

    ``jobs`` maps each job name to its checkpoint directory, which is never modified.
    """
    messages_df = open_topic(spark, source).read()
    reports = (
        _compute_lag(
            messages_df, Subscription(source, checkpoint).positions(spark)
        ).select(F.lit(name).alias("job_name"), "*")
        for name, checkpoint in jobs.items()
    )
    return reduce(DataFrame.unionByName, reports)


def _compute_lag(messages_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Compute lag per partition. ``offsets_df`` and the aggregate each have at most one row per topic partition."""
    is_unread = "(msg_offset <= committed_offset) IS NOT TRUE"
    partition_stats_df = (
        messages_df.join(F.broadcast(offsets_df), "partition_id", "left")
        .groupBy("partition_id", "committed_offset")
        .agg(
            F.expr("max(msg_offset) AS last_offset"),
            F.expr(f"count_if({is_unread}) AS lag_messages"),
            F.expr(
                f"zeroifnull(sum(length(msg_value)) FILTER (WHERE {is_unread})) AS lag_bytes"
            ),
            F.expr(f"min(broker_time) FILTER (WHERE {is_unread}) AS oldest"),
            F.expr("max(broker_time) AS newest"),
        )
    )
    lag_df = partition_stats_df.withColumn(
        "newest", F.max("newest").over(Window.partitionBy())
    )
    lag_seconds = F.zeroifnull(whole_units_between("oldest", "newest", SECOND))
    return lag_df.withColumn("lag_seconds", lag_seconds).drop("oldest", "newest")
