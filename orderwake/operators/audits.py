"""Audit topic offsets, message keys and payload schemas."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwake.functions.bitsets import bit_mask, gap_lengths, word_index
from orderwake.functions.messages import (
    SENTINEL_FIELD,
    wrap_with_sentinel,
    sentinel_hash,
)
from orderwake.operators.slices import lag_value, slice_by
from orderwake.schemas import EVENT_COLUMNS


def audit_offsets(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Report message volume and offset gaps for each topic partition.

    Offsets are packed into bitsets before the shuffle, and partitions are scanned in ranges of about
    a million offsets, so parallelism is not limited by the number of topic partitions.
    """
    keys = ["topic_name", "partition_id"]
    topic_dfs = [
        messages.withColumn("topic_name", F.lit(name))
        for name, messages in topics.items()
    ]
    offset_bitsets = (
        reduce(DataFrame.unionByName, topic_dfs)
        .groupBy(*keys, word_index("msg_offset").alias("word"))
        .agg(
            F.bit_or(bit_mask("msg_offset")).alias("offsets"),
            F.expr("count(*) AS messages"),
            F.expr("min(msg_offset) AS first_offset"),
            F.expr("max(msg_offset) AS last_offset"),
            F.expr("sum(coalesce(length(msg_value), 0)) AS total_bytes"),
        )
    )
    with_previous_offset = slice_by(
        offset_bitsets, keys, ["word"], F.expr("shiftright(word, 14)")
    ).scan(before=lag_value("last_offset"))
    leading_gap = F.expr("filter(array(first_offset - before - 1), gap -> gap > 0)")
    return (
        with_previous_offset.withColumn(
            "gaps", F.concat(leading_gap, gap_lengths("offsets"))
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(messages) AS messages"),
            F.expr("min(first_offset) AS first_offset"),
            F.expr("max(last_offset) AS last_offset"),
            F.expr("sum(size(gaps)) AS gap_count"),
            F.expr(
                "max(last_offset) - min(first_offset) + 1 - sum(bit_count(offsets)) AS missing_offsets"
            ),
            F.expr("coalesce(max(array_max(gaps)), 0) AS largest_gap"),
            F.expr("sum(total_bytes) AS total_bytes"),
        )
    )


def audit_message_keys(events: DataFrame) -> DataFrame:
    """Find orders whose decoded messages span multiple partitions or are not all keyed by order id.

    A broker only guarantees ordering within a partition, so these orders' events can arrive out of order.
    """
    per_partition = (
        events.where("order_id IS NOT NULL")
        .groupBy("order_id", "partition_id")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("count_if(msg_key IS NULL) AS unkeyed"),
            F.expr("count_if(msg_key <> string(order_id)) AS miskeyed"),
        )
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("messages", "unkeyed", "miskeyed")
    ]
    per_order = per_partition.groupBy("order_id").agg(
        F.expr("count(*) AS partitions"), *sum_exprs
    )
    return per_order.where("partitions > 1 OR unkeyed > 0 OR miskeyed > 0")


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report the observed top-level fields and JSON types, and whether each matches the declared schema."""
    is_single_value = F.try_variant_get(
        "parsed", f"$[1].{SENTINEL_FIELD}", "bigint"
    ) == F.col("mark")
    fields = (
        messages.select(
            "broker_time",
            wrap_with_sentinel().alias("text"),
            sentinel_hash().alias("mark"),
        )
        .withColumn("parsed", F.try_parse_json("text"))
        .withColumn(
            "payload", F.when(is_single_value, F.expr("variant_get(parsed, '$[0]')"))
        )
        .lateralJoin(
            messages.sparkSession.tvf.variant_explode_outer(F.col("payload").outer())
        )
        .withColumn("stored_as", F.schema_of_variant("value"))
    )
    # VARIANT stores integers wider than 64 bits as DECIMAL or DOUBLE, so keep the raw text to classify them.
    may_overflow_bigint = "startswith(stored_as, 'D') AND abs(double(value)) > 9e18"
    variant_type_stats = fields.groupBy(
        "key", "stored_as", F.expr(f"if({may_overflow_bigint}, text, NULL) AS text")
    ).agg(
        F.expr("count(*) AS messages"),
        F.expr("min(broker_time) AS first_seen"),
        F.expr("max(broker_time) AS last_seen"),
    )
    json_kind_sql = """CASE substring_index(stored_as, '<', 1)
        WHEN 'STRING' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'VOID' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
        ELSE if(from_json(text, 'array<map<string, string>>')[0][key] RLIKE '^-?[0-9]+$', 'integer', 'decimal')
    END"""
    observed_fields = (
        variant_type_stats.where("key IS NOT NULL")
        .groupBy(F.expr("key AS field_name"), F.expr(f"{json_kind_sql} AS json_kind"))
        .agg(
            F.expr("sum(messages) AS messages"),
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(last_seen) AS last_seen"),
        )
    )
    is_declared = " OR ".join(
        f"(field_name = '{name}' AND json_kind IN ('null', '{'integer' if data_type == 'bigint' else 'string'}'))"
        for name, data_type in EVENT_COLUMNS.items()
    )
    return observed_fields.selectExpr("*", f"{is_declared} AS is_declared")
