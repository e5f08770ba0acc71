"""A reader for the five exported tables, and a sandbox for running jobs against them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderwake.functions.files import row_id
from orderwake.schemas import FILE_LIST_COLUMNS, HISTORY, MESSAGE_COLUMNS, STATE, to_ddl
from orderwake.session import new_work_folder
from orderwake.sources.tables import shallow_clone_table, read_table
from orderwake.sources.topics import open_topic
from orderwake.streaming.subscription import Subscription

EXPORTED_TABLES = {
    "orders_raw": MESSAGE_COLUMNS,
    "orders_dlq": MESSAGE_COLUMNS,
    "orders_bronze": HISTORY.columns,
    "orders_current": STATE.columns,
    "data_files": FILE_LIST_COLUMNS,
}

# Plans start many short queries in one session. Disabling class loader isolation lets them share generated code.
SHORT_QUERY_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}


class ExportReader:
    """Read-only access to ``<data_dir>/<table>.parquet``, which may be a file or a folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self._data_dir}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read one of ``EXPORTED_TABLES`` with its fixed schema."""
        return self.spark.read.schema(to_ddl(EXPORTED_TABLES[name])).parquet(
            self.path(name)
        )

    def messages(self) -> DataFrame:
        return open_topic(self.spark, self.path("orders_raw")).read()

    def dead_letters(self) -> DataFrame:
        return open_topic(self.spark, self.path("orders_dlq")).read()

    def history(self) -> DataFrame:
        return self.table("orders_bronze")

    def history_with_row_ids(self) -> DataFrame:
        """Read the history with row ids, so operators that sort an order's rows can split duplicates across slices."""
        return self.history().select("*", row_id())

    def state(self) -> DataFrame:
        return self.table("orders_current")

    def file_list(self) -> DataFrame:
        return self.table("data_files")


class Sandbox(ExportReader):
    """An export reader with a new working folder for the tables, topics and checkpoints of one run."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir)
        self._folder = new_work_folder(spark)

    def at(self, name: str) -> str:
        """Return the path of one of this run's outputs."""
        return f"{self._folder}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table written by this run."""
        return read_table(self.spark, self.at(name))

    @cached_property
    def history_copy(self) -> str:
        """The path of a writable shallow clone of the exported history table."""
        shallow_clone_table(
            self.spark, self.at("history"), HISTORY, self.path("orders_bronze")
        )
        return self.at("history")

    @cached_property
    def state_copy(self) -> str:
        """The path of a writable shallow clone of the exported state table."""
        shallow_clone_table(
            self.spark, self.at("state"), STATE, self.path("orders_current")
        )
        return self.at("state")

    def backlog(self) -> Subscription:
        """Return a subscription that streams the messages directly from the export as one micro-batch."""
        return Subscription(
            self.path("orders_raw"), self.at("progress"), settings=SHORT_QUERY_SETTINGS
        )
