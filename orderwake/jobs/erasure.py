"""Erase the ids of inactive users while preserving all other order data."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwake.functions.times import utc_day
from orderwake.operators.codec import decode_fields
from orderwake.operators.hot_keys import left_join_skewed
from orderwake.schemas import HISTORY, MESSAGE_COLUMNS, STATE
from orderwake.session import cached
from orderwake.sources.tables import open_table, read_table
from orderwake.sources.topics import open_topic


def erase_users(
    spark: SparkSession,
    history: str,
    state: str,
    dead_letters: str,
    cutoff: datetime,
    output: str,
) -> DataFrame:
    """Copy history, state and dead letters, redacting the ids of users last seen before the cutoff.

    Writes ``history``, ``state`` and ``dead-letters`` under the new directory ``output``; erased ids are never written
    there. Point the jobs at the copies, then delete the originals. Returns counts per table and day.
    """
    output_paths = [f"{output}/{name}" for name in ("history", "state", "dead-letters")]
    before_df = _collect_user_records(spark, history, state, dead_letters)
    last_seen_df = (
        before_df.where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.max("seen_at").alias("last_seen"))
    )
    with cached(last_seen_df.where(F.col("last_seen") < cutoff)) as inactive_users_df:
        dlq_df = left_join_skewed(
            _letters(spark, dead_letters), inactive_users_df, "user_id"
        )
        payload = F.when(F.isnull("last_seen"), F.col("msg_value")).otherwise(
            _redact_user_id()
        )
        dlq_df.withColumn("msg_value", payload).select(*MESSAGE_COLUMNS).write.parquet(
            output_paths[2]
        )
        for source, target, spec in (
            (history, output_paths[0], HISTORY),
            (state, output_paths[1], STATE),
        ):
            source_df, table = read_table(spark, source), open_table(
                spark, target, spec
            )
            table.add_columns(dict(source_df.dtypes))
            joined_df = left_join_skewed(source_df, inactive_users_df, "user_id")
            table.overwrite(
                joined_df.withColumn(
                    "user_id", F.expr("if(last_seen IS NULL, user_id, NULL)")
                )
            )

    group_keys = "table_name", utc_day("seen_at").alias("row_day")
    counts_before_df = before_df.groupBy(*group_keys).agg(
        F.count("user_id").alias("named_before")
    )
    counts_after_df = (
        _collect_user_records(spark, *output_paths)
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(user_id) AS named"),
            F.expr("count(DISTINCT user_id) AS remaining_users"),
        )
    )
    return counts_after_df.join(counts_before_df, ["table_name", "row_day"]).selectExpr(
        "table_name",
        "row_day",
        "row_count",
        "named_before - named AS erased_rows",
        "row_count - named AS anonymous_rows",
        "remaining_users",
    )


def _letters(spark: SparkSession, dead_letters: str) -> DataFrame:
    return decode_fields(open_topic(spark, dead_letters).read(), "user_id")


def _collect_user_records(
    spark: SparkSession, history: str, state: str, dead_letters: str
) -> DataFrame:
    """Union history, state and dead letters into rows of table name, user id and write time."""
    sources = (
        ("orders_bronze", read_table(spark, history), "ingest_time"),
        ("orders_current", read_table(spark, state), "updated_at"),
        ("orders_dlq", _letters(spark, dead_letters), "broker_time"),
    )
    dfs = (
        df.selectExpr(f"'{name}' AS table_name", "user_id", f"{ts_col} AS seen_at")
        for name, df, ts_col in sources
    )
    return reduce(DataFrame.unionByName, dfs)


def _redact_user_id() -> Column:
    """Remove ``user_id`` from a dead-letter payload, preserving all other fields, including unknown ones."""
    fields = F.from_json(F.col("msg_value").cast("string"), "map<string, variant>")
    return F.to_json(F.map_filter(fields, lambda name, _: name != "user_id")).cast(
        "binary"
    )
