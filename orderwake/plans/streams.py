"""Plans that run the streaming aggregations and lookups against an export."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from orderwake.jobs.history import version_history
from orderwake.operators.matching import MATCHES, select_findings, match_steps
from orderwake.operators.running import state_to_events, to_state_with_tombstones
from orderwake.operators.versions import get_visible_versions
from orderwake.plans.export import Sandbox
from orderwake.plans.feeding import deliveries, run_daily
from orderwake.schemas import EVENT_COLUMNS, POSITION_COLUMNS
from orderwake.sources.tables import open_table
from orderwake.streaming import appends, matching, upserts, windows


def status_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed 5-minute windows after the metrics job processes all messages in one micro-batch."""
    sandbox = Sandbox(spark, data_dir)
    windows.start_status_metrics(
        spark, sandbox.backlog(), sandbox.at("metrics")
    ).awaitTermination()
    return sandbox.read("metrics")


def status_metrics_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed 5-minute windows after one run per day, excluding late events dropped by the watermark."""
    sandbox = Sandbox(spark, data_dir)
    run_daily(sandbox, windows.start_status_metrics, sandbox.at("metrics"))
    return sandbox.read("metrics")


def stream_sliding_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event count and total amount per status for closed 1-hour windows sliding every 5 minutes."""
    sandbox = Sandbox(spark, data_dir)
    windows.start_sliding_metrics(
        spark, sandbox.backlog(), sandbox.at("metrics")
    ).awaitTermination()
    return sandbox.read("metrics")


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's closed session windows over order creation and payment events."""
    sandbox = Sandbox(spark, data_dir)
    windows.start_user_sessions(
        spark, sandbox.backlog(), sandbox.at("sessions")
    ).awaitTermination()
    return sandbox.read("sessions")


def stream_dedup_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events not already in the history, deduplicated by keeping the earliest message."""
    sandbox = Sandbox(spark, data_dir)
    run_daily(
        sandbox,
        appends.start_deduplicated_append,
        sandbox.history_copy,
        sandbox.at("memory"),
    )
    return (
        sandbox.read("history")
        .where("partition_id IS NOT NULL")
        .select(*POSITION_COLUMNS, *EVENT_COLUMNS)
    )


def stream_enrich_from_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid events with null user ids and amounts filled in from the state table."""
    sandbox = Sandbox(spark, data_dir)
    run_daily(
        sandbox, appends.start_enrichment, sandbox.state_copy, sandbox.at("events")
    )
    return sandbox.read("events")


def stream_state_with_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order state with tombstones for deletes, seeded from the exported state table."""
    sandbox = Sandbox(spark, data_dir)
    open_table(spark, sandbox.at("latest"), upserts.LATEST_EVENTS).overwrite(
        state_to_events(sandbox.state())
    )
    run_daily(sandbox, upserts.start_latest_events, sandbox.at("latest"))
    return to_state_with_tombstones(sandbox.read("latest"))


def stream_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live order count and total amount per status after each daily micro-batch."""
    sandbox = Sandbox(spark, data_dir)
    run_daily(
        sandbox, upserts.start_status_totals, sandbox.at("totals"), sandbox.at("memory")
    )
    return sandbox.read("totals").select(
        "batch_day", "status", "live_orders", "total_amount"
    )


def stream_live_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event count, distinct orders and order amount per 5-minute window and status, including late events."""
    sandbox = Sandbox(spark, data_dir)
    run_daily(
        sandbox,
        upserts.start_order_metrics,
        sandbox.at("metrics"),
        sandbox.at("memory"),
    )
    return sandbox.read("metrics")


def stream_payment_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each created order as paid within 30 minutes, overdue or pending."""
    sandbox = Sandbox(spark, data_dir)
    run_daily(
        sandbox,
        upserts.start_payment_deadlines,
        sandbox.at("outcomes"),
        sandbox.at("memory"),
    )
    return sandbox.read("outcomes")


def order_versions_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the versioned order table from the history, then update it incrementally in daily batches."""
    sandbox = Sandbox(spark, data_dir)
    version_history(spark, sandbox.history_copy, sandbox.at("versions"))
    run_daily(sandbox, upserts.start_versioning, sandbox.at("versions"))
    return get_visible_versions(sandbox.read("versions"))


def payment_shipment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's creation, payment and shipment, first from the history and then from three topics."""
    sandbox = Sandbox(spark, data_dir)
    orders, payments, shipments = map(sandbox.at, ("orders", "payments", "shipments"))
    open_table(spark, sandbox.at("matches"), MATCHES).overwrite(
        match_steps(sandbox.history())
    )
    with deliveries(sandbox) as topic:
        routed = replace(
            topic.subscription, source=orders, progress=sandbox.at("matching-progress")
        )
        for _ in topic.daily():
            matching.start_routing(
                spark, topic.subscription, orders, payments, shipments
            ).awaitTermination()
            matching.start_matching(
                spark, routed, payments, shipments, sandbox.at("matches")
            ).awaitTermination()
    return select_findings(sandbox.read("matches"))
