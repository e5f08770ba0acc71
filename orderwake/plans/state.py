"""Reporting, reconciliation and recovery plans for the exported state table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwake.jobs.state import rebuild_state, recover_state, repair_state
from orderwake.operators import current, merge
from orderwake.operators.codec import decode
from orderwake.plans.export import ExportReader, Sandbox


def preview_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 state rows with the lowest order ids."""
    return current.preview(ExportReader(spark, data_dir).state())


def current_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise current order counts and amounts by status."""
    return current.summarise_by_status(ExportReader(spark, data_dir).state())


def stuck_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open orders that have been idle for over two days, or whose null event time blocks updates."""
    return current.find_stuck_orders(ExportReader(spark, data_dir).state())


def user_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise open, delivered and cancelled order counts and net amount by user."""
    return current.summarise_by_user(ExportReader(spark, data_dir).state())


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge of pending messages and return each order's action and before/after values."""
    reader = ExportReader(spark, data_dir)
    return merge.build_change_feed(reader.state(), decode(reader.messages()))


def merge_pending_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order state with pending messages merged in, without writing anything."""
    reader = ExportReader(spark, data_dir)
    return merge.apply_changes(reader.state(), decode(reader.messages()))


def reconcile_current_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose state row does not match the history."""
    reader = ExportReader(spark, data_dir)
    return merge.reconcile(reader.state(), reader.history())


def rebuild_current_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state table after upserting each order's latest create or update event."""
    sandbox = Sandbox(spark, data_dir)
    return rebuild_state(spark, sandbox.history_copy, sandbox.state_copy)


def repair_current_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state table after repairing it from the history, with repaired rows flagged."""
    sandbox = Sandbox(spark, data_dir)
    return repair_state(spark, sandbox.history_copy, sandbox.state_copy)


def replay_history_by_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover a lost state table by replaying the history's batches with the live merge rules."""
    sandbox = Sandbox(spark, data_dir)
    return recover_state(spark, sandbox.history_copy, sandbox.at("recovered"))
