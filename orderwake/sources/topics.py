"""Open a message topic by its location: ``kafka://<servers>/<topic>``, or a Parquet folder.

For both topic types, reads return ``MESSAGE_COLUMNS`` and writes expect ``msg_key`` and ``msg_value``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwake.schemas import MESSAGE_COLUMNS, to_ddl
from orderwake.session import create_local_dataframe
from orderwake.sources.commits import Batch, WriteConflict
from orderwake.sources.locations import Location, find_last_entry_number

KAFKA_PREFIX = "kafka://"

# By default Spark ignores new files modified over a week before the newest one, which can affect copied files.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Hash the path without its scheme, so that file:/a and file:///a identify the same file.
_PATH_HASH_TEMPLATE = "xxhash64(regexp_replace({}, '^[^/]*/+', ''))"
_FILE_PATH_HASH = _PATH_HASH_TEMPLATE.format("_metadata.file_path")

COMMITTED_COLUMNS = {"partition_id": "bigint", "committed_offset": "bigint"}


class FolderTopic:
    """A topic backed by Parquet files: either a topic export or a folder that keeps receiving new files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Location(spark, path)

    def check_exists(self) -> None:
        """Raise if the topic is missing."""
        if not self._folder.exists():
            raise FileNotFoundError(f"no topic at {self._folder.uri}")

    def create(self) -> FolderTopic:
        """Create the topic's folder if it does not exist."""
        self._folder.make_folder()
        return self

    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch DataFrame."""
        reader = self.spark.read.schema(to_ddl(MESSAGE_COLUMNS))
        return reader.parquet(self._folder.uri, recursiveFileLookup=True)

    def stream(
        self, starting_offsets: str, checkpoint: str, options: Mapping[str, str]
    ) -> DataFrame:
        """Stream files as they arrive.

        Starting at ``latest`` records the existing files in the checkpoint folder. Only those files are
        skipped, without being opened, on this run and on every restart.
        """
        self.check_exists()
        reader = (
            self.spark.readStream.schema(to_ddl(MESSAGE_COLUMNS))
            .options(**_MAX_FILE_AGE_OPTIONS)
            .options(**options)
        )
        messages = reader.parquet(self._folder.uri, recursiveFileLookup=True)
        if starting_offsets == "latest" and (
            backlog := (Location(self.spark, checkpoint) / "backlog").remember(
                self._file_digests
            )
        ):
            return messages.where(f"{_FILE_PATH_HASH} NOT IN ({backlog})")
        return messages

    def send(self, messages: DataFrame, batch: Batch | None = None) -> None:
        """Write messages to the next numbered subfolder, unless ``batch`` is already committed.

        Each write task acts as a topic partition. Offsets start at the subfolder's number times 2^33, so
        (partition, offset) pairs are unique. The latest subfolder records the last batch of every stream.
        """
        sequence_no = find_last_entry_number(self._sent) + 1
        batches = (
            json.loads((self._sent(sequence_no - 1) / "_batches").read_text())
            if sequence_no
            else {}
        )
        if batch and batches.get(batch.writer, -1) >= batch.number:
            return
        temp_folder = self._folder / f"_draft-{uuid.uuid4().hex}"
        messages.selectExpr(
            "string(msg_key) AS msg_key",
            "binary(msg_value) AS msg_value",
            "bigint(spark_partition_id()) AS partition_id",
            f"{sequence_no << 33}L + (monotonically_increasing_id() & {(1 << 33) - 1}L) AS msg_offset",
            "current_timestamp() AS broker_time",
        ).write.parquet(temp_folder.uri)
        (temp_folder / "_batches").create_text(
            json.dumps(batches | ({batch.writer: batch.number} if batch else {}))
        )
        if not temp_folder.move_to(self._sent(sequence_no)):
            raise WriteConflict(f"another job is sending to {self._folder.uri}")

    def positions(self, offset: Mapping, source_log: str) -> DataFrame:
        """Return the last consumed offset per partition, from a stream's checkpointed offset and file source log."""
        log_df = self.spark.read.json(source_log, "path string, batchId bigint")
        files_df = log_df.where(F.col("batchId") <= offset["logOffset"]).selectExpr(
            f"{_PATH_HASH_TEMPLATE.format('path')} AS file"
        )
        max_offsets_df = (
            self.read()
            .groupBy("partition_id", "_metadata.file_path")
            .agg(F.max("msg_offset").alias("last"))
        )
        consumed_df = max_offsets_df.join(
            files_df,
            F.expr(f"{_PATH_HASH_TEMPLATE.format('file_path')} = file"),
            "semi",
        )
        return (
            consumed_df.groupBy("partition_id")
            .agg(F.max("last"))
            .toDF(*COMMITTED_COLUMNS)
        )

    def _sent(self, sequence_no: int) -> Location:
        return self._folder / f"sent-{sequence_no:010d}"

    def _file_digests(self) -> str:
        """Return the file path hashes as SQL literals. This is less per-file state than Spark's file source keeps."""
        files_df = self.spark.read.load(
            self._folder.uri, "binaryFile", recursiveFileLookup=True
        )
        return ", ".join(
            f"{digest}L" for (digest,) in files_df.selectExpr(_FILE_PATH_HASH).collect()
        )


class KafkaTopic:
    """A Kafka topic. The session requires the ``spark-sql-kafka`` package."""

    def __init__(self, spark: SparkSession, servers: str, name: str):
        self.spark = spark
        self.name = name
        self._connection = {"kafka.bootstrap.servers": servers}

    def check_exists(self) -> None:
        """Try to fetch a message, which raises if the topic does not exist on the broker."""
        self.read().isEmpty()

    def create(self) -> KafkaTopic:
        """Raise if the topic is missing, since only Kafka administrators can create it."""
        self.check_exists()
        return self

    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch DataFrame."""
        return from_kafka(
            self.spark.read.load(format="kafka", **self.read_options("earliest", {}))
        )

    def stream(
        self, starting_offsets: str, checkpoint: str, options: Mapping[str, str]
    ) -> DataFrame:
        """Stream the topic. Spark applies ``starting_offsets`` only when there are no checkpointed offsets."""
        return from_kafka(
            self.spark.readStream.load(
                format="kafka", **self.read_options(starting_offsets, options)
            )
        )

    def send(self, messages: DataFrame, batch: Batch | None = None) -> None:
        """Produce messages. Spark's Kafka sink is at-least-once, so a retried batch may write duplicates."""
        to_kafka(messages).write.save(
            format="kafka", mode="append", topic=self.name, **self._connection
        )

    def positions(self, offset: Mapping, source_log: str) -> DataFrame:
        """Return the last consumed offset per partition. The checkpoint stores the next offset to read."""
        rows = [
            (int(partition), next_offset - 1)
            for partition, next_offset in offset[self.name].items()
            if next_offset
        ]
        return create_local_dataframe(self.spark, rows, COMMITTED_COLUMNS)

    def read_options(
        self, starting_offsets: str, options: Mapping[str, str]
    ) -> dict[str, str]:
        """Build the reader options. Topics have few partitions, so ``minPartitions`` splits them across all cores."""
        min_partitions = str(self.spark.sparkContext.defaultParallelism)
        defaults = {
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "minPartitions": min_partitions,
        }
        return {**self._connection, **defaults, **options}


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Return the topic at ``location`` without connecting to it or creating it."""
    if not location.startswith(KAFKA_PREFIX):
        return FolderTopic(spark, location)
    servers, _, name = location.removeprefix(KAFKA_PREFIX).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {KAFKA_PREFIX}<servers>/<topic>, got {location}")
    return KafkaTopic(spark, servers, name)


def from_kafka(records: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to ``MESSAGE_COLUMNS``."""
    return records.selectExpr(
        "string(key) AS msg_key",
        "value AS msg_value",
        "bigint(partition) AS partition_id",
        "offset AS msg_offset",
        "timestamp AS broker_time",
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Rename message columns to those expected by Spark's Kafka sink."""
    return messages.selectExpr("binary(msg_key) AS key", "binary(msg_value) AS value")
