"""Create and inspect tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwake.schemas import HISTORY, METRICS, STATE, TableSpec
from orderwake.session import create_local_dataframe
from orderwake.sources.tables import shallow_clone_table, open_parquet_table, open_table


def create_tables(spark: SparkSession, history: str, state: str, metrics: str) -> None:
    """Create the history, state and metrics tables if they do not exist."""
    for location, spec in ((history, HISTORY), (state, STATE), (metrics, METRICS)):
        open_table(spark, location, spec)


def adopt_history(spark: SparkSession, dataset: str, history: str) -> None:
    """Create a history table as a shallow clone of existing Parquet data, without moving or modifying it."""
    _validate_source_schema(spark, dataset, HISTORY)
    shallow_clone_table(spark, history, HISTORY, dataset)


def adopt_state(spark: SparkSession, dataset: str, state: str) -> None:
    """Create a state table as a shallow clone of existing Parquet data, without moving or modifying it."""
    _validate_source_schema(spark, dataset, STATE)
    shallow_clone_table(spark, state, STATE, dataset)


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List a table's live data files with their row counts and sizes in bytes."""
    return open_table(spark, location).files()


def list_unused_folders(spark: SparkSession, location: str) -> DataFrame:
    """List the directories of a Parquet table that are no longer, or not yet, referenced."""
    folders = open_parquet_table(spark, location).unused_folders()
    return create_local_dataframe(
        spark, [(folder,) for folder in folders], {"folder": "string"}
    )


def _validate_source_schema(spark: SparkSession, dataset: str, spec: TableSpec) -> None:
    """Check the schema and key uniqueness. A missing column, such as a partition column, would silently be null."""
    df = spark.read.parquet(dataset, recursiveFileLookup=True)
    if missing := spec.columns.items() - set(df.dtypes):
        raise ValueError(f"the files at {dataset} lack the columns {sorted(missing)}")
    if spec.key and not df.groupBy(*spec.key).count().where("count > 1").isEmpty():
        raise ValueError(f"{dataset} has several rows for one {', '.join(spec.key)}")
