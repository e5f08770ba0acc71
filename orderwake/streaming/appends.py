"""Streaming jobs that process each message individually and append the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderwake.operators.codec import decode, encode_dead_letters, with_ingest_time
from orderwake.operators.enrichment import DEDUP_KEYS, enrich, deduplicate_new_events
from orderwake.operators.events import filter_invalid_events, filter_valid_events
from orderwake.schemas import (
    EVENT_COLUMNS,
    HISTORY,
    MESSAGE_COLUMNS,
    POSITION_COLUMNS,
    TableSpec,
)
from orderwake.session import cached
from orderwake.sources.commits import Batch
from orderwake.sources.tables import open_parquet_table, open_table
from orderwake.sources.topics import open_topic
from orderwake.streaming.subscription import Subscription

CAPTURED_MESSAGES = TableSpec(MESSAGE_COLUMNS | {"run_no": "int"})

IDENTITIES = TableSpec(
    {name: EVENT_COLUMNS[name] for name in DEDUP_KEYS}, key=tuple(DEDUP_KEYS)
)

ENRICHED_EVENTS = TableSpec(
    POSITION_COLUMNS
    | EVENT_COLUMNS
    | {"is_known": "boolean", "snapshot_status": "string"}
)


def start_landing(
    spark: SparkSession, subscription: Subscription, output: str
) -> StreamingQuery:
    """Append every message to a history table without validation. Malformed messages decode to nulls."""
    return subscription.run(
        _read_events(spark, subscription), open_table(spark, output, HISTORY).append
    )


def start_history_append(
    spark: SparkSession, subscription: Subscription, output: str
) -> StreamingQuery:
    """Append valid events to a history table, including duplicates."""
    events = filter_valid_events(_read_events(spark, subscription))
    return subscription.run(events, open_table(spark, output, HISTORY).append)


def start_dead_letters(
    spark: SparkSession, subscription: Subscription, output: str
) -> StreamingQuery:
    """Run the ingest job's dead-letter branch as a standalone query with its own checkpoint."""
    dead_letters = encode_dead_letters(
        filter_invalid_events(_read_events(spark, subscription))
    )
    topic = open_topic(spark, output).create()
    return subscription.run(
        dead_letters, lambda df, batch: topic.send(df.hint("rebalance"), batch)
    )


def start_capture(
    spark: SparkSession, subscription: Subscription, output: str, run_no: int = 1
) -> StreamingQuery:
    """Append raw messages to a table, tagged with the caller's ``run_no``."""
    messages = subscription.messages(spark).withColumn("run_no", F.lit(run_no))
    return subscription.run(
        messages, open_table(spark, output, CAPTURED_MESSAGES).append
    )


def start_deduplicated_append(
    spark: SparkSession, subscription: Subscription, output: str, memory: str
) -> StreamingQuery:
    """Deduplicate events against a history table and append the new ones with their source partition and offset.

    Deduplication keys are stored at ``memory`` and never expire, so arbitrarily late duplicates are detected. The
    first run seeds them from the history table; if another job later appends to that table, use a new ``memory``.
    """
    history = open_table(spark, output, HISTORY)
    history.add_columns(POSITION_COLUMNS)
    seen_keys = open_parquet_table(spark, memory, IDENTITIES)
    if not seen_keys.notes().get("has_history"):
        seen_keys.overwrite(
            history.read().select(*DEDUP_KEYS).dropna().distinct(), {"has_history": 1}
        )

    def write_batch(events: DataFrame, batch: Batch) -> None:
        with cached(events), cached(
            deduplicate_new_events(events, seen_keys.lookup(events))
        ) as new_events:
            history.append(new_events, batch)
            seen_keys.upsert(new_events, batch)

    return subscription.run(
        filter_valid_events(
            _read_events(spark, subscription, *POSITION_COLUMNS, "broker_time")
        ),
        write_batch,
    )


def start_enrichment(
    spark: SparkSession, subscription: Subscription, state: str, output: str
) -> StreamingQuery:
    """Enrich valid events from a state table and append them to ``output``. The state table is not modified."""
    state_table = open_table(spark, state)
    output_table = open_table(spark, output, ENRICHED_EVENTS)

    def write_batch(events: DataFrame, batch: Batch) -> None:
        with cached(events):
            output_table.append(
                enrich(events, state_table.lookup(events.select("order_id"))), batch
            )

    return subscription.run(
        filter_valid_events(_read_events(spark, subscription, *POSITION_COLUMNS)),
        write_batch,
    )


def _read_events(
    spark: SparkSession, subscription: Subscription, *message_columns: str
) -> DataFrame:
    events = with_ingest_time(decode(subscription.messages(spark)))
    return events.selectExpr(*HISTORY.columns, *message_columns)
