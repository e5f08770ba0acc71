"""Source and checkpoint configuration for streaming jobs."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderwake.session import default_settings, create_local_dataframe
from orderwake.sources.commits import Batch
from orderwake.sources.locations import Location
from orderwake.sources.topics import COMMITTED_COLUMNS, open_topic

START_POSITIONS = ("earliest", "latest")

# On a local filesystem, Spark's default checkpoint file manager spawns several processes per file.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class Subscription:
    """Configuration for one streaming job consuming one topic.

    Attributes:
        source: the topic's location.
        progress: a directory dedicated to this job's checkpointed offsets and state.
        start: starting position for the first run. Later runs resume from ``progress``.
        interval: micro-batch trigger interval, such as ``"1 minute"``. If unset, the job
            processes all available messages and stops.
        options: Spark source options, for example ``maxOffsetsPerTrigger``.
        settings: SQL settings for this query only, applied unless already set on the session.
    """

    source: str
    progress: str
    start: str = "earliest"
    interval: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    settings: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.start not in START_POSITIONS:
            raise ValueError(
                f"start must be one of {START_POSITIONS}, got {self.start!r}"
            )

    def preferring(self, settings: Mapping[str, str]) -> Subscription:
        """Return a copy with ``settings`` added as defaults. Existing settings take precedence."""
        return replace(self, settings={**settings, **self.settings})

    def messages(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming DataFrame."""
        return open_topic(spark, self.source).stream(
            self.start, self.progress, self.options
        )

    def positions(self, spark: SparkSession) -> DataFrame:
        """Return the last offset of each consumed partition as of the latest committed micro-batch."""
        checkpoint = Location(spark, f"{self.progress}/checkpoint")
        committed_batch_ids = (checkpoint / "commits").names("[0-9]*")
        if not committed_batch_ids:
            return create_local_dataframe(spark, [], COMMITTED_COLUMNS)
        # A Spark offset log entry has a version line, a metadata line, and one line per source.
        offset_json = (
            (checkpoint / "offsets" / max(committed_batch_ids, key=int))
            .read_text()
            .splitlines()[2]
        )
        return open_topic(spark, self.source).positions(
            json.loads(offset_json), (checkpoint / "sources" / "0").uri
        )

    def run(
        self, df: DataFrame, process_batch: Callable[[DataFrame, Batch], None]
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` for each micro-batch of ``df``.

        The writer ID is stored alongside the checkpoint. A new checkpoint restarts batch IDs at zero,
        so a new writer ID prevents tables from treating those batches as already committed.
        """
        progress_dir = Location(df.sparkSession, self.progress)
        configured = (
            self.preferring(_LOCAL_CHECKPOINT_SETTINGS)
            if progress_dir.qualified().startswith("file:")
            else self
        )
        writer_id = (progress_dir / "writer").remember(lambda: uuid.uuid4().hex)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        sink = df.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, Batch(writer_id, batch_id)
            )
        )
        with default_settings(df.sparkSession, configured.settings):
            return sink.trigger(**trigger).start(
                checkpointLocation=f"{self.progress}/checkpoint"
            )


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop the query when the ``with`` block exits, even on error."""
    try:
        yield query
    finally:
        query.stop()


def catch_up(query: StreamingQuery) -> None:
    """Block until a running query has committed all data that arrived before this call."""
    # The first call can return early if a source poll started before the last message arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def await_all(*queries: StreamingQuery) -> None:
    """Block until all queries terminate, raising as soon as any of them fails."""
    active = list(queries)
    while active:
        active = [query for query in active if not query.awaitTermination(1)]
