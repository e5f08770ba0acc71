"""Simulate production inputs from an export: incremental message delivery and tables with small files."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderwake.functions.times import HOUR, floor_time, utc_day
from orderwake.plans.export import SHORT_QUERY_SETTINGS, Sandbox
from orderwake.schemas import TableSpec
from orderwake.session import concurrent_writer_settings
from orderwake.sources.locations import Location, scratch_folder
from orderwake.sources.sorted_pieces import get_sort_task_count
from orderwake.sources.tables import shallow_clone_table
from orderwake.streaming.subscription import Subscription

log = logging.getLogger(__name__)

_MIN_FILE_ROWS = 8_000


class Deliveries:
    """Feeds an initially empty file-based topic, publishing each batch atomically with a directory rename."""

    def __init__(self, messages: DataFrame, folder: Location, progress: str):
        self._messages = messages
        self._folder = folder
        self._topic = folder / "topic"
        self._topic.make_folder()
        self.subscription = Subscription(
            self._topic.uri, progress, settings=SHORT_QUERY_SETTINGS
        )

    def deliver(self, condition: Column) -> None:
        """Publish the messages matching ``condition`` to the topic as new files."""
        batch_dir = uuid.uuid4().hex
        self._messages.where(condition).write.parquet((self._folder / batch_dir).uri)
        (self._folder / batch_dir).move_to(self._topic / batch_dir)

    def daily(self) -> Iterator[str]:
        """Publish one UTC day of messages per iteration and yield its date."""
        staging_dir = self._folder / "waiting"
        # Exports are sorted by time, so write several files per task to spread each day across all cores.
        target_file_count = 4 * self._folder.spark.sparkContext.defaultParallelism
        rows_per_file = max(_MIN_FILE_ROWS, self._messages.count() // target_file_count)
        writer = self._messages.withColumn("day", utc_day("broker_time")).write
        with concurrent_writer_settings(self._folder.spark):
            writer.option("maxRecordsPerFile", rows_per_file).parquet(
                staging_dir.uri, partitionBy="day"
            )
        for partition_dir in staging_dir.names("day=*"):
            day = partition_dir.removeprefix("day=")
            (staging_dir / partition_dir).move_to(self._topic / day)
            yield day


@contextmanager
def deliveries(box: Sandbox) -> Iterator[Deliveries]:
    """Yield a ``Deliveries`` for the exported messages and delete its temporary files on exit."""
    with scratch_folder(box.spark) as folder:
        yield Deliveries(box.table("orders_raw"), folder, box.at("progress"))


def run_daily(
    box: Sandbox, start_job: Callable[..., StreamingQuery], *locations: str
) -> None:
    """Run a streaming job once per day of messages. With no messages, run it once to create its outputs."""
    with deliveries(box) as feeder:
        day = None
        for day in feeder.daily():
            log.info("running %s on %s", start_job.__name__, day)
            start_job(box.spark, feeder.subscription, *locations).awaitTermination()
        if day is None:
            start_job(box.spark, feeder.subscription, *locations).awaitTermination()


def write_hourly_files(
    df: DataFrame, write_time_col: str, spec: TableSpec, location: str
) -> str:
    """Write ``df`` as a table with one file per hour of ``write_time_col`` and return its location."""
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, get_sort_task_count(df)
    )
    hourly_df = df.withColumn("hour", F.unix_seconds(floor_time(write_time_col, HOUR)))
    hourly_df.repartitionById(
        num_partitions, F.expr(f"int(pmod(hour div 3600, {num_partitions}))")
    ).write.parquet(f"{location}-hourly", partitionBy="hour")
    shallow_clone_table(df.sparkSession, location, spec, f"{location}-hourly")
    return location
