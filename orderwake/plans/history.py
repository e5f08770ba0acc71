"""Queries and derived tables built on the exported history table."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from orderwake.jobs.history import (
    append_with_event_type,
    archive_history,
    deduplicate_history,
    version_history,
)
from orderwake.operators import history, lateness
from orderwake.operators.codec import decode
from orderwake.plans.export import ExportReader, Sandbox

AS_OF = datetime(2025, 3, 12, tzinfo=UTC)
KNOWN_AT = datetime(2025, 3, 12, 6, tzinfo=UTC)
RETENTION_CUTOFF = datetime(2025, 3, 10, tzinfo=UTC)


def latest_event_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event (including deletes) and the event count for each order."""
    return history.get_latest_events_with_counts(
        ExportReader(spark, data_dir).history()
    )


def state_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    known_at: datetime = KNOWN_AT,
) -> DataFrame:
    """Return a snapshot of all orders at ``as_of``, using only events ingested by ``known_at``."""
    return history.orders_as_of(
        ExportReader(spark, data_dir).history(), as_of, known_at
    )


def order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each order with its validity interval (SCD Type 2)."""
    sandbox = Sandbox(spark, data_dir)
    return version_history(spark, sandbox.history_copy, sandbox.at("versions"))


def dedup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history, returning one row per distinct event with its occurrence count."""
    sandbox = Sandbox(spark, data_dir)
    return deduplicate_history(spark, sandbox.history_copy, sandbox.at("cleaned"))


def history_retention(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Archive superseded events ingested before ``cutoff`` and return the retained history."""
    sandbox = Sandbox(spark, data_dir)
    return archive_history(
        spark,
        sandbox.history_copy,
        sandbox.at("retained"),
        sandbox.at("archive"),
        cutoff,
    )


def history_add_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic's events to the history, adding an ``event_type`` column that is null for existing rows."""
    sandbox = Sandbox(spark, data_dir)
    return append_with_event_type(
        spark, sandbox.path("orders_raw"), sandbox.history_copy
    )


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history rows that violate each data quality rule, per ingestion day."""
    return history.build_quality_report(ExportReader(spark, data_dir).history())


def event_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs with conflicting payloads, where deduplicating by ID would lose data."""
    export = ExportReader(spark, data_dir)
    return history.find_event_id_conflicts(export.history(), decode(export.messages()))


def out_of_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events ingested after a newer event for the same order."""
    return lateness.overtaken_events(
        ExportReader(spark, data_dir).history_with_row_ids()
    )


def ingest_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingestion gaps longer than five minutes in the history."""
    return lateness.find_ingest_stalls(ExportReader(spark, data_dir).history())
