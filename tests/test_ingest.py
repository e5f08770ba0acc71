"""Tests for the ingest job and daily run: outputs, batch reports and failure recovery."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import StreamingQueryException

from orderwake.jobs.daily import CheckFailed, check_not_empty, load_and_check
from orderwake.operators.codec import decode
from orderwake.schemas import EVENT_COLUMNS, ORDER_COLUMNS
from orderwake.sources.tables import read_table
from orderwake.streaming.ingest import IngestJob
from orderwake.streaming.subscription import Subscription
from tests.building import event, send
from tests.comparing import rows

# The raw bytes are a synthetic malformed message.
FIRST_BATCH = [event("a", "c", 1, second=1), event("b", "c", 2, second=1), b"not json"]
SECOND_BATCH = [
    event("c", "d", 1, second=2),
    *[event("d", "u", 2, second=2)] * 2,
    event("e", "c", 3),
    event("f", None),
]


@pytest.fixture
def new_job(spark, place):
    return lambda: IngestJob(
        spark, place("history"), place("state"), place("letters"), place("reports")
    )


def collect_output_event_ids(job: IngestJob) -> list[list[str]]:
    """Return the event IDs in the history table, state table and dead-letter queue."""
    state_df = job.state.read().selectExpr("last_event_id AS event_id")
    output_dfs = job.history.read(), state_df, decode(job.dead_letters.read())
    return [[event_id for (event_id,) in rows(df, "event_id")] for df in output_dfs]


@pytest.mark.parametrize(
    ("output", "write"),
    [
        ("dead_letters", "send"),
        ("history", "append"),
        ("state", "upsert"),
        ("reports", "append"),
    ],
)
def test_sink_failure_fails_job_and_restart_completes_batch(
    topic, subscription, new_job, output, write
):
    def fail_write(*args, **kwargs):
        raise OSError("storage is down")

    send(topic, FIRST_BATCH)
    new_job().start(subscription).awaitTermination()
    send(topic, SECOND_BATCH)
    failing_job = new_job()
    setattr(getattr(failing_job, output), write, fail_write)
    with pytest.raises(StreamingQueryException, match="storage is down"):
        failing_job.start(subscription).awaitTermination()

    job = new_job()
    job.start(subscription).awaitTermination()
    assert collect_output_event_ids(job) == [list("abcdde"), ["d", "e"], [None, "f"]]
    assert rows(job.reports.read(), "batch_id", "messages", "rejected") == [
        (0, 3, 1),
        (1, 5, 1),
    ]


def test_rerun_is_noop_and_unchanged_rows_keep_updated_at(topic, subscription, new_job):
    job = new_job()
    send(topic, FIRST_BATCH)
    job.start(subscription).awaitTermination()
    before = (
        rows(job.history.read()),
        rows(job.state.read()),
        rows(job.dead_letters.read()),
    )
    job.start(subscription).awaitTermination()
    assert (
        rows(job.history.read()),
        rows(job.state.read()),
        rows(job.dead_letters.read()),
    ) == before

    send(
        topic,
        [event("stale", order_id=1, second=0), event("fresh", order_id=2, second=5)],
    )
    job.start(subscription).awaitTermination()
    unchanged_row, updated_row = rows(job.state.read())
    assert unchanged_row == before[1][0]
    assert updated_row[-1] > before[1][1][-1]


def test_reports_record_counts_and_durations_per_batch(topic, subscription, new_job):
    job = new_job()
    for batch in (FIRST_BATCH, SECOND_BATCH):
        send(topic, batch)
        job.start(subscription).awaitTermination()
    assert rows(job.reports.read(), "batch_id", "inserted", "updated", "deleted") == [
        (0, 2, 0, 0),
        (1, 1, 1, 1),
    ]
    for append_sec, merge_sec, total_sec in rows(
        job.reports.read(), "bronze_append_sec", "merge_sec", "total_sec"
    ):
        assert 0 < append_sec < append_sec + merge_sec < total_sec


def test_fully_rejected_batch_writes_only_dead_letters(topic, subscription, new_job):
    job = new_job()
    send(topic, [None])
    job.start(subscription).awaitTermination()
    assert job.history.unused_folders() == job.state.unused_folders() == []
    assert job.history.files().isEmpty() and job.state.files().isEmpty()
    assert rows(job.reports.read(), "rejected", "inserted", "total_sec") == [
        (1, 0, None)
    ]
    ((key, payload),) = rows(job.dead_letters.read(), "msg_key", "msg_value")
    assert (key, list(json.loads(payload))) == (None, ["ingest_time"])


def test_new_checkpoint_reprocesses_topic_into_same_tables(
    topic, subscription, new_job, place
):
    job = new_job()
    send(topic, FIRST_BATCH)
    job.start(subscription).awaitTermination()
    history = rows(job.history.read(), *EVENT_COLUMNS)
    state = rows(job.state.read(), *ORDER_COLUMNS)
    job.start(Subscription(str(topic), place("new-progress"))).awaitTermination()
    assert rows(job.history.read(), *EVENT_COLUMNS) == sorted(history * 2)
    assert rows(job.state.read(), *ORDER_COLUMNS) == state


def test_daily_run_is_idempotent(spark, topic, subscription, place):
    locations = [place(name) for name in ("history", "state", "letters", "metrics")]
    send(topic, [*FIRST_BATCH, event("later", order_id=2, second=3600)])
    for _ in range(2):
        counts = rows(load_and_check(spark, subscription, *locations))
        assert counts == [
            ("dead_letters", 1),
            ("history", 3),
            ("metrics", 1),
            ("state", 2),
        ]


def test_daily_run_creates_nothing_when_source_is_missing(spark, tmp_path, place):
    with pytest.raises(FileNotFoundError):
        load_and_check(
            spark, Subscription(place("absent"), place("progress")), *map(place, "abcd")
        )
    assert list(tmp_path.iterdir()) == []


def test_daily_run_fails_on_empty_or_missing_state(spark, topic, subscription, place):
    send(topic, [event(op="d")])
    with pytest.raises(CheckFailed):
        load_and_check(
            spark, subscription, *map(place, ("history", "state", "letters", "metrics"))
        )
    assert read_table(spark, place("history")).count() == 1
    with pytest.raises(FileNotFoundError):
        check_not_empty(spark, place("absent"))
