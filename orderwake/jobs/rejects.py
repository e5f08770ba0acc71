"""Jobs that quarantine rejected messages and redrive the repairable ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwake.functions.events import is_valid
from orderwake.operators.codec import decode, encode, with_ingest_time
from orderwake.operators.events import filter_valid_events
from orderwake.operators.rejects import quarantine, repair_dead_letters
from orderwake.schemas import EVENT_COLUMNS, HISTORY, MESSAGE_COLUMNS, POSITION_COLUMNS
from orderwake.session import cached
from orderwake.sources.tables import store
from orderwake.sources.topics import open_topic


def split_topic(
    spark: SparkSession, source: str, events: str, rejects: str
) -> DataFrame:
    """Store a topic's valid events and quarantine its rejects with their raw payloads. Returns the rejects."""
    decoded_df = decode(open_topic(spark, source).read())
    # Only rejects need the raw payload, so null it out for valid events before caching.
    with cached(
        decoded_df.withColumn("msg_value", F.when(~is_valid(), F.col("msg_value")))
    ) as messages_df:
        store(
            with_ingest_time(filter_valid_events(messages_df)).select(*HISTORY.columns),
            events,
        )
        return store(quarantine(messages_df).hint("rebalance"), rejects)


def redrive_letters(
    spark: SparkSession, dead_letters: str, output: str, parked: str
) -> DataFrame:
    """Publish repaired dead letters to a topic and store the rest unchanged. Returns each message's outcome."""
    with cached(
        repair_dead_letters(decode(open_topic(spark, dead_letters).read()))
    ) as dlq_df:
        store(dlq_df.where("outcome = 'parked'").select(*MESSAGE_COLUMNS), parked)
        open_topic(spark, output).create().send(
            encode(dlq_df.where("outcome = 'redriven'"), exact_times=True)
        )
    return dlq_df.select(*POSITION_COLUMNS, "outcome", *EVENT_COLUMNS)
