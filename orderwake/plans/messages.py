"""Batch plans that decode, audit and redrive messages from the exported topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwake.functions.events import is_valid
from orderwake.jobs.history import publish_history
from orderwake.jobs.rejects import redrive_letters, split_topic
from orderwake.operators.audits import (
    audit_message_keys,
    audit_offsets,
    detect_schema_drift,
)
from orderwake.operators.codec import decode, decode_fields
from orderwake.operators.merge import build_change_feed
from orderwake.operators.rejects import repair_dead_letters, triage_dead_letters
from orderwake.plans.export import ExportReader, Sandbox
from orderwake.schemas import EVENT_COLUMNS, POSITION_COLUMNS


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into typed event columns with its partition, offset and validity flag."""
    events = decode(ExportReader(spark, data_dir).messages())
    return events.select(
        *POSITION_COLUMNS, *EVENT_COLUMNS, is_valid().alias("is_valid")
    )


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history into a topic and return the keyed JSON messages."""
    sandbox = Sandbox(spark, data_dir)
    messages = publish_history(spark, sandbox.history_copy, sandbox.at("topic"))
    return messages.selectExpr("msg_key", "string(msg_value) AS msg_value")


def quarantine_with_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined messages with their partition, offset, rejection reason and hex-encoded raw payload."""
    sandbox = Sandbox(spark, data_dir)
    rejected_df = split_topic(
        spark,
        sandbox.path("orders_raw"),
        sandbox.at("events"),
        sandbox.at("quarantine"),
    )
    return rejected_df.selectExpr(
        *POSITION_COLUMNS,
        "msg_key",
        "broker_time",
        "reason",
        "hex(msg_value) AS payload_hex",
    )


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive repairable dead letters, park the rest, and return each with its outcome."""
    sandbox = Sandbox(spark, data_dir)
    return redrive_letters(
        spark, sandbox.path("orders_dlq"), sandbox.at("redriven"), sandbox.at("parked")
    )


def dead_letter_redrive_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how redriving the repairable dead letters would change each affected order."""
    export = ExportReader(spark, data_dir)
    return build_change_feed(
        export.state(),
        repair_dead_letters(decode(export.dead_letters())).where(
            "outcome = 'redriven'"
        ),
    )


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dead letters by day and missing fields, counting affected orders absent from the state table."""
    export = ExportReader(spark, data_dir)
    return triage_dead_letters(decode(export.dead_letters()), export.state())


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed payload fields and JSON types with their first-seen and last-seen times."""
    return detect_schema_drift(ExportReader(spark, data_dir).messages())


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume and offset gaps for each partition of the order and dead-letter topics."""
    export = ExportReader(spark, data_dir)
    return audit_offsets(
        {name: export.table(name) for name in ("orders_raw", "orders_dlq")}
    )


def topic_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose messages have missing or incorrect keys or span partitions, risking out-of-order delivery."""
    return audit_message_keys(
        decode_fields(ExportReader(spark, data_dir).messages(), "order_id")
    )
