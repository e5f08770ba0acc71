"""SparkSession helpers for shared work folders, caching and small local DataFrames."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderwake.schemas import to_ddl

# These caches are only read a few times before being dropped, so compression is not worth the cost.
_CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def build_session(app_name: str) -> SparkSession:
    """Build a SparkSession for the CLI. Master, memory and catalogs come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="orderwake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/orderwake-{uuid.uuid4().hex}"


def is_work_folder(spark: SparkSession, location: str) -> bool:
    """Return whether a location is within a folder from ``new_work_folder``."""
    return location.startswith(f"{get_shared_folder(spark)}/orderwake-")


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block."""
    with default_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings in a ``with`` block. Threads running jobs concurrently should use separate sessions."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like ``changed_settings``, but only apply settings that are not already set on the session."""
    return changed_settings(
        spark,
        {
            name: settings[name]
            for name in settings
            if spark.conf.get(name, None) is None
        },
    )


def fast_listing_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Use one file listing task per core in a ``with`` block, instead of Spark's default of one per folder."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return default_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def concurrent_writer_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent file writers in a ``with`` block, so tasks that write few partitions skip the sort."""
    return changed_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "8"})


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame that has size statistics for the optimizer and needs no Python worker."""
    if not rows:
        null_columns = ", ".join(
            f"cast(NULL AS {data_type}) AS `{name}`"
            for name, data_type in columns.items()
        )
        return spark.sql(f"SELECT {null_columns} WHERE false")
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
