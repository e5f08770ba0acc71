"""Tests for watermarks, late events and batch retries in the streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace

import pytest
from pyspark.errors import StreamingQueryException

from orderwake.operators.versions import get_visible_versions
from orderwake.sources.key_ranges import ROWS_PER_RANGE_SETTING
from orderwake.sources.parquet_tables import ParquetTable
from orderwake.sources.tables import open_table, read_table
from orderwake.sources.topics import open_topic
from orderwake.streaming import appends, upserts, windows
from orderwake.streaming.subscription import Subscription
from tests.building import event, send, collected_at
from tests.comparing import rows, settings

BATCHES = (
    [
        event("a", "c", 1, 0),
        event("b", "c", 2, 60),
        event("c", "u", 3, 700, status="PAID"),
        event("x", None),
    ],
    [
        event("d", "d", 1, 600),
        event("e", "u", 2, 90, amount=99),
        event("f", "c", 3, 650),
        event("g", "c", 4, 9000),
    ],
)

ONE_TABLE_JOBS = (
    appends.start_landing,
    windows.start_status_metrics,
    windows.start_sliding_metrics,
    windows.start_user_sessions,
    upserts.start_latest_events,
    upserts.start_versioning,
)
TWO_TABLE_JOBS = (
    appends.start_deduplicated_append,
    upserts.start_status_totals,
    upserts.start_order_metrics,
    upserts.start_payment_deadlines,
)


@dataclass(frozen=True)
class CrashBeforeCommit(Subscription):
    """Subscription that fails after writing a batch, before Spark commits it to the checkpoint."""

    def run(self, df, write_batch):
        def write_then_fail(batch_df, batch):
            write_batch(batch_df, batch)
            raise OSError("lost")

        return super().run(df, write_then_fail)


def result(spark, location):
    return rows(read_table(spark, location).drop("ingest_time"))


@pytest.mark.parametrize("start", ONE_TABLE_JOBS + TWO_TABLE_JOBS)
def test_batch_retry_is_idempotent(spark, topic, subscription, place, start):
    def run_job(job_subscription, table_name):
        state_locations = (
            [place(f"{table_name}-memory")] if start in TWO_TABLE_JOBS else []
        )
        start(
            spark, job_subscription, place(table_name), *state_locations
        ).awaitTermination()

    for batch in BATCHES:
        send(topic, batch)
        run_job(subscription, "calm")
        with pytest.raises(StreamingQueryException, match="lost"):
            run_job(
                CrashBeforeCommit(
                    str(topic),
                    place("retried-progress"),
                    settings=subscription.settings,
                ),
                "retried",
            )
        run_job(
            Subscription(
                str(topic), place("retried-progress"), settings=subscription.settings
            ),
            "retried",
        )
    assert result(spark, place("retried")) == result(spark, place("calm")) != []


@pytest.mark.parametrize("start", TWO_TABLE_JOBS)
def test_failure_between_table_commits_loses_no_data(
    spark, topic, subscription, place, monkeypatch, start
):
    original_commit = ParquetTable._commit
    commit_attempts = []

    def fail_every_second_commit(table, *args):
        commit_attempts.append(table)
        if len(commit_attempts) % 2 == 0:
            raise OSError("lost")
        original_commit(table, *args)

    interrupted_subscription = Subscription(
        str(topic), place("stopped-progress"), settings=subscription.settings
    )
    for batch in BATCHES:
        send(topic, batch)
        start(
            spark, subscription, place("calm"), place("calm-memory")
        ).awaitTermination()
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(ParquetTable, "_commit", fail_every_second_commit)
            start(
                spark,
                interrupted_subscription,
                place("stopped"),
                place("stopped-memory"),
            ).awaitTermination()
        start(
            spark, interrupted_subscription, place("stopped"), place("stopped-memory")
        ).awaitTermination()
    assert result(spark, place("stopped")) == result(spark, place("calm"))


def test_batch_retry_does_not_duplicate_dead_letters(spark, topic, subscription, place):
    send(topic, BATCHES[0])
    with pytest.raises(StreamingQueryException, match="lost"):
        appends.start_dead_letters(
            spark, CrashBeforeCommit(str(topic), subscription.progress), place("out")
        ).awaitTermination()
    appends.start_dead_letters(spark, subscription, place("out")).awaitTermination()
    assert open_topic(spark, place("out")).read().count() == 1


def test_windows_emit_once_and_accept_late_events_only_while_open(
    spark, topic, subscription, place
):
    # Each step lists the input (minute, amount) pairs and the (minute, count, total) windows they close.
    steps = [
        ([(0, 10), (4.99, 20), (5, 30), (None, 99)], []),
        ([(15, 40)], [(0, 2, 30)]),
        ([(1, 50), (6, None)], []),
        ([(22, 60)], [(5, 2, 30)]),
        ([(11, 70), (40, 80)], [(10, 1, 70), (15, 1, 40), (20, 1, 60)]),
    ]
    expected = []
    for batch, closed_windows in steps:
        send(
            topic,
            [
                event(second=minute and minute * 60, amount=amount)
                for minute, amount in batch
            ],
        )
        windows.start_status_metrics(
            spark, subscription, place("metrics")
        ).awaitTermination()
        expected += [
            (collected_at(minute * 60), count, total)
            for minute, count, total in closed_windows
        ]
        assert (
            rows(
                read_table(spark, place("metrics")),
                "window_start",
                "order_count",
                "total_amount",
            )
            == expected
        )


def test_session_spans_restart_and_inactivity_equal_to_gap(
    spark, topic, subscription, place
):
    for seconds in ([0], [1800, 3601], [3601 + 1800 + 600]):
        send(topic, [event(second=second) for second in seconds])
        windows.start_user_sessions(
            spark, subscription, place("sessions")
        ).awaitTermination()
    assert rows(
        read_table(spark, place("sessions")),
        "session_start",
        "session_end",
        "event_count",
    ) == [
        (collected_at(0), collected_at(3600), 2),
        (collected_at(3601), collected_at(5401), 1),
    ]


def test_payment_outcomes_update_with_event_time_and_late_events(
    spark, topic, subscription, place
):
    steps = [
        (event(second=5000), "pending"),
        (event(order_id=2, second=6800, status="SHIPPING"), "pending"),
        (event(order_id=2, second=6801, status="DELIVERED"), "overdue"),
        (event(second=6800, status="PAID"), "paid"),
        (event(second=4999), "overdue"),
        (event(second=10, status="PAID"), "overdue"),
        (event(second=0), "paid"),
    ]
    for input_event, expected_outcome in steps:
        send(topic, [input_event])
        upserts.start_payment_deadlines(
            spark, subscription, place("outcomes"), place("memory")
        ).awaitTermination()
        assert rows(read_table(spark, place("outcomes")), "order_id", "outcome") == [
            (1, expected_outcome)
        ]


def test_late_event_splits_version_without_leaving_stale_rows(
    spark, topic, subscription, place
):
    send(
        topic,
        [
            event("a", second=0),
            event("b", second=10),
            event("d", "d", second=30),
            event("z", order_id=2),
        ],
    )
    upserts.start_versioning(spark, subscription, place("versions")).awaitTermination()
    send(topic, [event("c", second=20), event("z", order_id=2)])
    upserts.start_versioning(spark, subscription, place("versions")).awaitTermination()

    table = open_table(spark, place("versions"))
    assert rows(
        get_visible_versions(table.read()), "event_id", "version_no", "valid_to"
    ) == [
        ("a", 1, collected_at(10)),
        ("b", 2, collected_at(20)),
        ("c", 3, collected_at(30)),
        ("z", 1, None),
    ]
    assert sum(count for (count,) in rows(table.files(), "record_count")) == 5


@pytest.mark.parametrize(
    "start", [upserts.start_versioning, *TWO_TABLE_JOBS[:1], *TWO_TABLE_JOBS[2:]]
)
def test_rows_scanned_for_recent_batch_do_not_scale_with_history(
    spark, tmp_path, monkeypatch, subscription, start
):
    def make_events(start_minute, end_minute):
        """Build one event per minute, with every other event on the hot key (order 0)."""
        statuses = ("CREATED", "CREATED", "PAID", "PAID")
        return [
            event(
                f"{10_000 + n:05d}",
                order_id=n % 2 * (10_000 + n // 4),
                second=60 * n,
                status=statuses[n % 4],
            )
            for n in range(start_minute, end_minute)
        ]

    def count_scanned_rows(history_size):
        base_dir = tmp_path / str(history_size)
        original_scan = ParquetTable._scan
        scanned_dfs = []
        job_subscription = replace(
            subscription,
            source=str(base_dir / "topic"),
            progress=str(base_dir / "progress"),
        )
        locations = [str(base_dir / name) for name in ("output", "memory")][
            : 1 + (start in TWO_TABLE_JOBS)
        ]
        send(base_dir / "topic", make_events(-history_size, 0))
        start(spark, job_subscription, *locations).awaitTermination()
        send(base_dir / "topic", make_events(0, 8))
        with monkeypatch.context() as patch:
            patch.setattr(
                ParquetTable,
                "_scan",
                lambda *args: scanned_dfs.append(original_scan(*args))
                or scanned_dfs[-1],
            )
            start(spark, job_subscription, *locations).awaitTermination()
        return sum(df.count() for df in scanned_dfs)

    with settings(spark, {ROWS_PER_RANGE_SETTING: "100"}):
        assert (
            count_scanned_rows(history_size=8_000)
            < 2 * count_scanned_rows(history_size=800)
            < 8_000
        )


def test_metrics_job_from_latest_skips_backlog_and_reports_actual_event_times(
    spark, topic, subscription, place
):
    latest_subscription = replace(subscription, start="latest")
    for seconds in ([0, 10_000], [1, 2, 900]):
        send(topic, [event(second=second) for second in seconds])
        query = windows.start_status_metrics(
            spark, latest_subscription, place("m"), state_partitions=3
        )
        query.awaitTermination()
    assert rows(read_table(spark, place("m")), "window_start", "order_count") == [
        (collected_at(0), 2)
    ]
    progress = query.recentProgress[0]
    assert str(progress.observedMetrics["event_time"]["watermark"]).startswith(
        "2025-03-1"
    )
    assert progress.stateOperators[0].numShufflePartitions == 3


def test_amount_delta_may_exceed_int64_but_total_overflow_raises(
    spark, topic, subscription, place
):
    def ingest_and_read_amount(input_event):
        send(topic, [input_event])
        upserts.start_order_metrics(
            spark, subscription, place("metrics"), place("memory")
        ).awaitTermination()
        return rows(read_table(spark, place("metrics")), "order_amount")

    for amount in (-5 * 10**18, 5 * 10**18):
        assert ingest_and_read_amount(event(amount=amount)) == [(amount,)]
    with pytest.raises(StreamingQueryException, match="OVERFLOW"):
        ingest_and_read_amount(event(order_id=2, amount=5 * 10**18))
