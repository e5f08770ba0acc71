"""Main ingest job: dead-letter invalid messages, append valid events to history and merge them into the state table."""

from __future__ import annotations

import logging
import time
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderwake.functions.events import is_delete, is_valid
from orderwake.functions.times import utc_day
from orderwake.operators.codec import decode, encode_dead_letters, with_ingest_time
from orderwake.operators.events import (
    filter_invalid_events,
    get_latest_events,
    filter_valid_events,
)
from orderwake.operators.merge import to_state_rows
from orderwake.schemas import HISTORY, STATE, TableSpec
from orderwake.session import cached, create_local_dataframe
from orderwake.sources.commits import Batch
from orderwake.sources.keyed_tables import UpsertCounts
from orderwake.sources.tables import open_table
from orderwake.sources.topics import open_topic
from orderwake.streaming.subscription import Subscription

log = logging.getLogger(__name__)

BATCH_REPORTS = TableSpec(
    {
        "batch_day": "date",
        "batch_id": "bigint",
        "messages": "bigint",
        "rejected": "bigint",
        "inserted": "bigint",
        "updated": "bigint",
        "deleted": "bigint",
        "bronze_append_sec": "double",
        "merge_sec": "double",
        "total_sec": "double",
    }
)


@dataclass
class BatchReport:
    """Metrics for one micro-batch. ``batch_day`` is the UTC date of its latest broker timestamp.

    Durations are None for a batch with no valid events. The inserted, updated and deleted counts are
    None if an earlier attempt already merged the batch, or if the state table is a catalog table.
    """

    batch_day: date
    batch_id: int
    messages: int
    rejected: int
    inserted: int | None = 0
    updated: int | None = 0
    deleted: int | None = 0
    bronze_append_sec: float | None = None
    merge_sec: float | None = None
    total_sec: float | None = None


class IngestJob:
    """Writes the history table, state table and dead-letter topic from a single read of the source topic.

    Each sink tracks its last committed batch. After a failure at any point, the incomplete batch is
    replayed and written only to the sinks that have not committed it. Missing tables are created.
    Batch reports are logged, and appended to the table at ``reports`` if one is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        history: str,
        state: str,
        dead_letters: str,
        reports: str | None = None,
    ):
        self.spark = spark
        self.history = open_table(spark, history, HISTORY)
        self.state = open_table(spark, state, STATE)
        self.dead_letters = open_topic(spark, dead_letters).create()
        self.reports = open_table(spark, reports, BATCH_REPORTS) if reports else None

    def start(self, subscription: Subscription) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if one exists."""
        events = with_ingest_time(decode(subscription.messages(self.spark)))
        return subscription.run(
            events.selectExpr(*HISTORY.columns, "broker_time"), self.store
        )

    def store(self, events: DataFrame, batch: Batch) -> None:
        """Write one micro-batch to all sinks. The batch is cached so that it is decoded only once."""
        batch_start = time.perf_counter()
        with cached(events):
            stats_df = events.agg(
                F.max(utc_day("broker_time")), F.count("*"), F.count_if(~is_valid())
            )
            batch_day, message_count, rejected_count = stats_df.first()
            if not message_count:
                return
            report = BatchReport(batch_day, batch.number, message_count, rejected_count)
            if rejected_count:
                self.dead_letters.send(
                    encode_dead_letters(filter_invalid_events(events)).hint(
                        "rebalance"
                    ),
                    batch,
                )
            if rejected_count < message_count:
                valid_events = filter_valid_events(events)
                append_start = time.perf_counter()
                self.history.append(valid_events, batch)
                merge_start = time.perf_counter()
                report.inserted, report.updated, report.deleted = self.merge(
                    valid_events, batch
                )
                merge_end = time.perf_counter()
                report.bronze_append_sec = merge_start - append_start
                report.merge_sec = merge_end - merge_start
                report.total_sec = merge_end - batch_start
        log.info("%s", report)
        if self.reports:
            self.reports.append(
                create_local_dataframe(
                    self.spark, [astuple(report)], BATCH_REPORTS.columns
                ),
                batch,
            )

    def merge(self, events: DataFrame, batch: Batch) -> UpsertCounts:
        """Merge each order's latest valid event into the state table, unless the existing row is newer."""
        changes = to_state_rows(get_latest_events(events), "op")
        return self.state.upsert(changes, batch, delete=is_delete(), guard="event_time")


def start_ingest(
    spark: SparkSession,
    subscription: Subscription,
    history: str,
    state: str,
    dead_letters: str,
    reports: str | None = None,
) -> StreamingQuery:
    """Start the ingest job: dead-letter invalid messages, append valid events and merge them into the state table."""
    return IngestJob(spark, history, state, dead_letters, reports).start(subscription)
