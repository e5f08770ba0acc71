"""Batch jobs that append to the history table, or derive a table or topic from it."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwake.functions.files import ROW_ID
from orderwake.operators.codec import decode, encode, with_ingest_time
from orderwake.operators.events import filter_valid_events
from orderwake.operators.history import (
    in_order_sample,
    get_latest_deduplicated_events,
    get_order_presence,
    deduplicate_events,
)
from orderwake.operators.sketches import (
    estimate_daily_counts,
    build_daily_sketches,
    estimate_date_range_counts,
)
from orderwake.operators.versions import VERSIONS, build_versions, get_visible_versions
from orderwake.schemas import EVENT_COLUMNS, HISTORY, STATE
from orderwake.session import cached
from orderwake.sources.tables import open_table, read_table, store
from orderwake.sources.topics import open_topic


def deduplicate_history(spark: SparkSession, history: str, output: str) -> DataFrame:
    """Write the history without the duplicates caused by retries and re-sent messages."""
    return store(deduplicate_events(read_table(spark, history)), output)


def archive_history(
    spark: SparkSession, history: str, retained: str, archive: str, cutoff: datetime
) -> DataFrame:
    """Split the history into a retained table and an archive of old rows that are superseded or invalid.

    All rows ingested at or after the cutoff are retained, as is each order's latest event
    among the older rows. Returns the retained table.
    """
    history_df = open_table(spark, history).read_with_row_ids()
    is_before_cutoff = F.col("ingest_time") < cutoff
    with cached(
        get_latest_deduplicated_events(history_df.where(is_before_cutoff))
    ) as latest_df:
        store(
            history_df.where(is_before_cutoff)
            .join(latest_df, ROW_ID, "anti")
            .drop(ROW_ID),
            archive,
        )
        return store(
            history_df.where(~is_before_cutoff).unionByName(latest_df).drop(ROW_ID),
            retained,
        )


def append_with_event_type(spark: SparkSession, source: str, history: str) -> DataFrame:
    """Add the producers' ``event_type`` column to the history schema and append a topic's valid events."""
    new_columns = {"event_type": "string"}
    table = open_table(spark, history, HISTORY)
    table.add_columns(new_columns)
    table.append(
        with_ingest_time(
            filter_valid_events(
                decode(open_topic(spark, source).read(), EVENT_COLUMNS | new_columns)
            )
        )
    )
    return table.read()


def publish_history(spark: SparkSession, history: str, output: str) -> DataFrame:
    """Publish every history row to a topic in the producer format, and return that topic's messages."""
    topic = open_topic(spark, output).create()
    topic.send(encode(read_table(spark, history)))
    return topic.read()


def version_history(spark: SparkSession, history: str, output: str) -> DataFrame:
    """Write the versioned order table, which ``streaming.upserts.start_versioning`` can update incrementally."""
    table = open_table(spark, output, VERSIONS)
    table.overwrite(build_versions(read_table(spark, history)))
    return get_visible_versions(table.read())


def sketch_history(spark: SparkSession, history: str, output: str) -> DataFrame:
    """Write daily sketches of distinct orders and users, and return their daily estimates."""
    return estimate_daily_counts(
        store(build_daily_sketches(read_table(spark, history)), output)
    )


def estimate_span(
    spark: SparkSession, sketches: str, first_day: date, last_day: date
) -> DataFrame:
    """Estimate distinct orders and users over a date range using only the stored sketches."""
    return estimate_date_range_counts(read_table(spark, sketches), first_day, last_day)


def sample_orders(
    spark: SparkSession,
    history: str,
    state: str,
    sampled_history: str,
    sampled_state: str,
    share: float = 0.1,
) -> DataFrame:
    """Copy all rows for a deterministic sample of orders, and list the sampled orders."""
    is_sampled = in_order_sample(share)
    sampled_history_df = store(
        read_table(spark, history).where(is_sampled), sampled_history
    )
    state_table = open_table(spark, sampled_state, STATE)
    state_table.overwrite(read_table(spark, state).where(is_sampled))
    return get_order_presence(sampled_history_df, state_table.read())
