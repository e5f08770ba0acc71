"""Tests for directory-backed topics and the Kafka and Iceberg code that runs without the connector packages."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest

from orderwake.jobs.daily import load_and_check
from orderwake.schemas import MESSAGE_COLUMNS, METRICS, STATE, to_ddl
from orderwake.sources.catalog_tables import (
    CatalogTable,
    build_compaction_statement,
    build_create_statements,
)
from orderwake.sources.tables import read_table
from orderwake.sources.topics import KafkaTopic, from_kafka, open_topic, to_kafka
from orderwake.streaming.appends import start_landing
from orderwake.streaming.subscription import Subscription
from orderwake.streaming.upserts import start_order_metrics
from tests.building import event, make_dataframe, send
from tests.comparing import rows


@pytest.mark.parametrize(("start", "expected"), [("earliest", "abc"), ("latest", "bc")])
def test_starting_offset_applies_only_to_first_run(
    spark, topic, subscription, place, start, expected
):
    for event_id in "abc":
        send(topic, [event(event_id)])
        start_landing(
            spark, replace(subscription, start=start), place("landing")
        ).awaitTermination()
    assert rows(read_table(spark, place("landing")), "event_id") == [
        (event_id,) for event_id in expected
    ]


def test_file_with_old_mtime_added_between_runs_is_read_once(
    spark, tmp_path, subscription, place
):
    topic = tmp_path / "a topic"
    latest_subscription = replace(subscription, source=str(topic), start="latest")
    for event_id in "abc":
        send(topic, [event(event_id)])
        for file in topic.iterdir():
            os.utime(file, (86_400, 86_400) if event_id > "a" else None)
        start_landing(spark, latest_subscription, place("landing")).awaitTermination()
    assert rows(read_table(spark, place("landing")), "event_id") == [("b",), ("c",)]


def test_daily_run_creates_no_tables_when_dlq_topic_is_missing(
    spark, subscription, tmp_path, monkeypatch
):
    def raise_unknown_topic(topic):
        raise LookupError(topic.name)

    monkeypatch.setattr(KafkaTopic, "read", raise_unknown_topic)
    history, state, metrics = (str(tmp_path / name) for name in "abc")
    with pytest.raises(LookupError, match="letters"):
        load_and_check(
            spark,
            subscription,
            history,
            state,
            "kafka://broker.example:9092/letters",
            metrics,
        )
    assert [path.name for path in tmp_path.iterdir()] == ["topic"]


def test_rejects_invalid_locations_and_starting_offsets(spark, subscription, place):
    with pytest.raises(ValueError, match="needs a table in a folder"):
        start_order_metrics(
            spark, subscription, "catalog:lake.shop.metrics", place("memory")
        )
    with pytest.raises(ValueError, match="start must be"):
        Subscription("topic", "progress", start="middle")
    with pytest.raises(ValueError, match="expected kafka://"):
        open_topic(spark, "kafka://broker.example:9092")


def test_kafka_subscription_options(spark):
    kafka = open_topic(spark, "kafka://a.example:9092,b.example:9092/orders_raw")
    assert kafka.read_options(
        "latest", {"minPartitions": "96", "maxOffsetsPerTrigger": "1000"}
    ) == {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "subscribe": "orders_raw",
        "startingOffsets": "latest",
        "minPartitions": "96",
        "maxOffsetsPerTrigger": "1000",
    }


def test_kafka_record_conversion_round_trips(spark):
    records = spark.sql(
        "SELECT binary('7') AS key, X'00FF' AS value, 't' AS topic, 2 AS partition, 9L AS offset, now() AS timestamp"
    )
    assert from_kafka(records).dtypes == list(MESSAGE_COLUMNS.items())
    assert rows(to_kafka(from_kafka(records))) == [(b"7", b"\x00\xff")]


def test_catalog_statements_are_valid_sql(spark):
    statements = [
        *build_create_statements("lake.shop.metrics", METRICS),
        build_compaction_statement("lake.shop.history", 1024),
    ]
    for statement in statements:
        spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
    assert statements[0] == "CREATE NAMESPACE IF NOT EXISTS lake.shop"
    assert statements[1].endswith("USING iceberg PARTITIONED BY (days(window_start))")
    assert statements[2].startswith(
        "CALL lake.system.rewrite_data_files(table => 'shop.history'"
    )


def test_catalog_merge_resolves_against_table_schema(spark):
    spark.sql(f"CREATE TABLE default.orders ({to_ddl(STATE.columns)}) USING parquet")
    table = CatalogTable(spark, "default.orders", STATE.key)
    # The built-in catalog rejects MERGE only after all names and types have been resolved.
    with pytest.raises(Exception, match="does not support MERGE INTO"):
        table.upsert(
            make_dataframe(spark, [event()], STATE.columns), guard="event_time"
        )
