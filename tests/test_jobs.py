"""Tests for the persisted outputs and idempotency of the batch jobs."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.errors import ArithmeticException

from orderwake.jobs.daily import maintain_tables
from orderwake.jobs.history import archive_history, publish_history, sample_orders
from orderwake.jobs.metrics import backfill_metrics, restate_late_events
from orderwake.jobs.rejects import redrive_letters, split_topic
from orderwake.jobs.state import rebuild_state, repair_state
from orderwake.jobs.tables import adopt_history, adopt_state
from orderwake.operators.codec import encode_dead_letters
from orderwake.operators.events import get_latest_events, filter_valid_events
from orderwake.operators.lateness import (
    select_streamed_metrics,
    evaluate_watermark_delays,
    streamed_and_full_metrics,
)
from orderwake.operators.lifecycle import compute_daily_balances
from orderwake.operators.metrics import compute_window_metrics
from orderwake.plans.export import Sandbox
from orderwake.plans.maintenance import daily_table_maintenance
from orderwake.schemas import (
    EVENT_COLUMNS,
    HISTORY,
    METRICS,
    ORDER_COLUMNS,
    POSITION_COLUMNS,
)
from orderwake.sources.parquet_tables import DailyTable
from orderwake.sources.tables import open_table
from orderwake.sources.topics import open_topic
from orderwake.streaming.appends import start_landing
from orderwake.streaming.ingest import start_ingest
from orderwake.streaming.subscription import Subscription
from tests.building import make_edge_case_tables, event, make_dataframe, write_export
from tests.comparing import rows


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("export"), **make_edge_case_tables(seed=4)
    )


@pytest.fixture
def box(spark, export):
    return Sandbox(spark, export)


def test_retained_plus_archived_rows_equal_history(spark, box):
    cutoff = datetime(2025, 3, 12, tzinfo=UTC)
    retained_df = archive_history(
        spark, box.history_copy, box.at("retained"), box.at("archive"), cutoff
    )
    assert rows(retained_df.unionByName(box.read("archive"))) == rows(box.history())
    assert rows(get_latest_events(filter_valid_events(retained_df))) == rows(
        get_latest_events(filter_valid_events(box.history()))
    )


def test_repair_is_idempotent(spark, box):
    first_run = repair_state(spark, box.history_copy, box.state_copy)
    assert not first_run.where("repaired").isEmpty()
    assert (
        first_run.where("NOT repaired")
        .drop("repaired")
        .exceptAll(box.state())
        .isEmpty()
    )
    second_run = repair_state(spark, box.history_copy, box.state_copy)
    assert second_run.where("repaired").isEmpty()
    assert rows(second_run.drop("repaired")) == rows(first_run.drop("repaired"))


def test_rebuild_logs_preview_and_is_idempotent(spark, box, caplog):
    with caplog.at_level("INFO", "orderwake"):
        first_run = rows(
            rebuild_state(spark, box.history_copy, box.state_copy), *ORDER_COLUMNS
        )
    assert caplog.text.count("row_no=") == 20
    assert (
        rows(rebuild_state(spark, box.history_copy, box.state_copy), *ORDER_COLUMNS)
        == first_run
    )


def test_backfill_overwrites_only_recomputed_partitions(spark, box):
    other_day_df = compute_window_metrics(
        make_dataframe(spark, [event(second=10 * 86_400)])
    )
    open_table(spark, box.at("metrics"), METRICS).append(other_day_df)
    for _ in range(2):
        metrics_df = backfill_metrics(spark, box.history_copy, box.at("metrics"))
        assert rows(metrics_df) == rows(
            compute_window_metrics(box.history()).unionByName(other_day_df)
        )


def test_window_total_raises_on_int64_overflow(spark):
    with pytest.raises(ArithmeticException):
        compute_window_metrics(
            make_dataframe(spark, [event(amount=2**62)] * 2)
        ).collect()


def test_restatement_matches_full_recompute_and_is_idempotent(spark, box):
    table = open_table(spark, box.at("metrics"), METRICS)
    table.append(select_streamed_metrics(streamed_and_full_metrics(box.history())))
    expected = rows(compute_window_metrics(box.history()))
    assert rows(table.read()) != expected
    for _ in range(2):
        restate_late_events(spark, box.history_copy, box.at("metrics"))
        assert rows(table.read()) == expected


@pytest.fixture
def undercounted(spark, place):
    """Return a metrics table with an undercounted window and a window on another day.

    The undercounted window counts three events (two of them dead-lettered) and is missing a fourth, late event.
    """
    history = [
        event("a", second=1),
        event("b", second=86_400),
        event("late", second=2, batch=1),
    ]
    rejected_df = make_dataframe(
        spark, [event(None, second=3), event(op=None, second=4)]
    )
    open_table(spark, place("history"), HISTORY).append(make_dataframe(spark, history))
    open_topic(spark, place("letters")).create().send(encode_dead_letters(rejected_df))
    table = open_table(spark, place("metrics"), METRICS)
    table.append(
        compute_window_metrics(
            make_dataframe(spark, history[:2]).unionByName(rejected_df)
        )
    )
    return table


def test_restatement_includes_dead_letters_and_never_lowers_counts(
    spark, place, undercounted
):
    with pytest.raises(ValueError, match="dead letters"):
        restate_late_events(spark, place("history"), place("metrics"))
    assert rows(undercounted.read(), "order_count") == [(1,), (3,)]
    restate_late_events(spark, place("history"), place("metrics"), place("letters"))
    assert rows(undercounted.read(), "order_count") == [(1,), (4,)]


def test_restatement_prunes_partitions_and_preserves_concurrent_append(
    spark, place, undercounted, monkeypatch
):
    original_scan = DailyTable._scan
    scanned_folders = []

    def scan_and_append(table, folders):
        scanned_folders.extend(folders)
        undercounted.append(
            compute_window_metrics(make_dataframe(spark, [event(second=600)] * 7))
        )
        return original_scan(table, folders)

    with monkeypatch.context() as patch:
        patch.setattr(DailyTable, "_scan", scan_and_append)
        restate_late_events(spark, place("history"), place("metrics"), place("letters"))
    assert rows(undercounted.read(), "order_count") == [(1,), (4,), (7,)]
    assert [name.partition("/")[2] for name in scanned_folders] == ["day=2025-03-17"]


def test_watermark_evaluation_does_not_overflow_on_large_on_time_amounts(spark):
    evaluation_df = evaluate_watermark_delays(
        make_dataframe(spark, [event(amount=5 * 10**18)] * 2)
    )
    assert set(rows(evaluation_df, "dropped_amount")) == {(0,)}


def test_daily_balance_delta_can_exceed_int64(spark):
    history_df = make_dataframe(
        spark,
        [event(amount=-(2**63), second=0), event(amount=2**63 - 1, second=86_400)],
    )
    assert rows(compute_daily_balances(history_df), "total_amount") == [(2**63 - 1,)]


def test_every_message_is_stored_as_valid_or_quarantined(spark, box):
    rejected_df = split_topic(
        spark, box.path("orders_raw"), box.at("events"), box.at("rejects")
    )
    assert (
        filter_valid_events(box.read("events")).count() + rejected_df.count()
        == box.messages().count()
    )


def test_redriven_messages_are_ingested_and_parked_messages_are_unchanged(spark, box):
    outcomes_df = redrive_letters(
        spark, box.path("orders_dlq"), box.at("redriven"), box.at("parked")
    )
    subscription = Subscription(box.at("redriven"), box.at("progress"))
    start_ingest(
        spark,
        subscription,
        box.at("new-history"),
        box.at("new-state"),
        box.at("letters"),
    ).awaitTermination()
    assert rows(box.read("new-history"), *EVENT_COLUMNS) == rows(
        outcomes_df.where("outcome = 'redriven'"), *EVENT_COLUMNS
    )
    parked_df = box.dead_letters().join(
        outcomes_df.where("outcome = 'parked'"), list(POSITION_COLUMNS), "semi"
    )
    assert rows(box.read("parked"), *parked_df.columns) == rows(parked_df)


def test_stream_reads_published_history(spark, box):
    publish_history(spark, box.history_copy, box.at("topic"))
    start_landing(
        spark, Subscription(box.at("topic"), box.at("progress")), box.at("landing")
    ).awaitTermination()
    exact_match_columns = [name for name in EVENT_COLUMNS if name != "event_time"]
    assert rows(box.read("landing"), *exact_match_columns) == rows(
        box.history(), *exact_match_columns
    )


def test_sample_keeps_complete_orders_and_approximates_fraction(spark, exports):
    sandbox = Sandbox(spark, str(exports / "sf0.01"))
    sample_df = sample_orders(
        spark,
        sandbox.history_copy,
        sandbox.state_copy,
        sandbox.at("some-history"),
        sandbox.at("some-state"),
    )
    for name, full_df in (
        ("some-history", sandbox.history()),
        ("some-state", sandbox.state()),
    ):
        assert rows(sandbox.read(name)) == rows(
            full_df.join(sample_df, "order_id", "semi"), *full_df.columns
        )

    event_counts = dict(
        rows(
            sandbox.history().where("order_id IS NOT NULL").groupBy("order_id").count()
        )
    )
    state_order_ids = {order_id for (order_id,) in rows(sandbox.state(), "order_id")}
    sample_rows = rows(sample_df)
    population_size = len(state_order_ids | event_counts.keys())
    assert abs(len(sample_rows) - population_size / 10) < population_size**0.5
    assert sample_rows == [
        (order_id, event_counts.get(order_id, 0), order_id in state_order_ids)
        for order_id, _, _ in sample_rows
    ]


def test_adoption_requires_all_columns_and_unique_keys(spark, box):
    box.history().write.parquet(box.at("by-op"), partitionBy="op")
    with pytest.raises(ValueError, match="lack the columns"):
        adopt_history(spark, box.at("by-op"), box.at("adopted"))
    box.state().union(box.state()).write.parquet(box.at("twice"))
    with pytest.raises(ValueError, match="several rows"):
        adopt_state(spark, box.at("twice"), box.at("adopted"))
    adopt_state(spark, box.path("orders_current"), box.at("adopted"))
    assert rows(box.read("adopted")) == rows(box.state())


def test_maintenance_reports_file_statistics(spark, place):
    table = open_table(spark, place("history"), HISTORY)
    for order_id in range(3):
        table.append(make_dataframe(spark, [event(order_id=order_id)]))
    report = rows(maintain_tables(spark, {"history": place("history")}))
    ((_, _, size),) = rows(table.files())
    assert report == [("history", 3, 1, 3, size)]


def test_hourly_files_are_compacted_into_one_per_table(spark, export):
    assert rows(daily_table_maintenance(spark, export), "file_count") == [(1,), (1,)]
