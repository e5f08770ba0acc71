"""Tests for the effects of rollback, user erasure, routing and lag reporting on stored data."""

from __future__ import annotations

import json
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderwake.jobs.erasure import erase_users
from orderwake.jobs.lag import report_lag
from orderwake.jobs.rollback import roll_back_period
from orderwake.operators.merge import get_latest_upserts
from orderwake.schemas import HISTORY, STATE
from orderwake.sources.parquet_tables import ParquetTable
from orderwake.sources.tables import open_table, read_table
from orderwake.sources.topics import open_topic
from orderwake.streaming.appends import start_landing
from orderwake.streaming.matching import start_routing
from tests.building import at, event, make_dataframe, send
from tests.comparing import rows


def write_tables(spark, place, events):
    open_table(spark, place("history"), HISTORY).append(make_dataframe(spark, events))
    state_df = get_latest_upserts(make_dataframe(spark, events)).selectExpr(
        "* EXCEPT (updated_at)", "event_time AS updated_at"
    )
    open_table(spark, place("state"), STATE).overwrite(state_df)
    return place("history"), place("state")


def test_rollback_resumes_after_failure_at_each_commit_and_is_idempotent(
    spark, place, monkeypatch
):
    events = [
        event("a"),
        event("bad", second=5, batch=1),
        event("new", order_id=2, batch=1),
        event("c", order_id=3),
    ]
    locations = *write_tables(spark, place, events), place("withdrawn"), place("resets")
    original_commit = ParquetTable._commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(ParquetTable, "_commit", commit_then_fail)
        for _ in locations:
            with pytest.raises(OSError, match="stopped"):
                roll_back_period(spark, *locations, at(86_460), at(86_520))
        resets_df = roll_back_period(spark, *locations, at(86_460), at(86_520))

    history_df, state_df, withdrawn_df, saved_resets_df = (
        read_table(spark, location) for location in locations
    )
    assert rows(resets_df, "order_id", "action") == [(1, "replaced"), (2, "removed")]
    assert (
        rows(history_df, "event_id")
        == rows(state_df, "last_event_id")
        == [("a",), ("c",)]
    )
    assert (
        rows(withdrawn_df, "event_id")
        == rows(saved_resets_df.select("old.last_event_id"))
        == [("bad",), ("new",)]
    )


def test_erasure_removes_inactive_user_ids_from_all_output_files(spark, topic, place):
    locations = write_tables(
        spark,
        place,
        [event(user_id="gone"), event(order_id=2, user_id="here", batch=9)],
    )
    # Synthetic dead letters; the last one is malformed.
    send(
        topic,
        [
            b'{"user_id":"gone","amount":5,"extra":[1,"x"]}',
            b'{ "user_id": "here" }',
            b"\xff",
        ],
    )
    erase_users(spark, *locations, str(topic), at(86_500), place("erased"))
    (_, redacted_payload), *other_messages = rows(
        open_topic(spark, place("erased/dead-letters")).read(),
        "msg_offset",
        "msg_value",
    )
    assert json.loads(redacted_payload) == {"amount": 5, "extra": [1, "x"]}
    assert other_messages == [(1, b'{ "user_id": "here" }'), (2, b"\xff")]
    file_contents = str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in Path(place("erased")).rglob("*.parquet")
        ]
    )
    assert file_contents.count("here") == 3 and "gone" not in file_contents


def test_every_message_is_forwarded_once_and_unchanged(
    spark, topic, subscription, place
):
    locations = [place(name) for name in ("orders", "payments", "shipments")]
    send(
        topic,
        [
            event(),
            event(status="PAID"),
            event(status="DELIVERED"),
            event(op="d", status="PAID"),
            None,
        ],
    )
    for _ in range(2):
        start_routing(spark, subscription, *locations).awaitTermination()
    sent = [
        value
        for _, value in rows(
            open_topic(spark, str(topic)).read(), "msg_offset", "msg_value"
        )
    ]
    forwarded = [
        rows(open_topic(spark, location).read(), "msg_offset", "msg_value")
        for location in locations
    ]
    assert [[sent.index(value) for _, value in messages] for messages in forwarded] == [
        [0, 3, 4],
        [1],
        [2],
    ]


def test_lag_report_reads_checkpoint_without_modifying_it(
    spark, topic, subscription, place
):
    send(topic, [b"ab", None])
    start_landing(spark, subscription, place("landing")).awaitTermination()
    send(topic, [b"cde"])
    paths_before = sorted(Path(place("")).rglob("*"))
    report_df = report_lag(
        spark,
        str(topic),
        {"landing": subscription.progress, "unstarted": place("none")},
    )
    assert rows(report_df) == [
        ("landing", 0, 1, 1000, 1, 3, 0),
        ("unstarted", 0, None, 1000, 3, 5, 87_400),
    ]
    assert sorted(Path(place("")).rglob("*")) == paths_before


def test_kafka_position_is_last_consumed_offset(spark):
    kafka = open_topic(spark, "kafka://broker.example:9092/orders")
    assert rows(kafka.positions({"orders": {"0": 7, "1": 0}}, "unused")) == [(0, 6)]


def test_concurrent_processes_publish_each_commit_exactly_once(tmp_path):
    script = (
        "import pathlib, sys; from orderwake.sources.locations import _link_new_file as publish; print(flush=True);"
        "input(); print(sum(publish(pathlib.Path(sys.argv[1], str(n)), b'x') for n in range(500)))"
    )
    popen_kwargs = {
        "stdin": subprocess.PIPE,
        "stdout": subprocess.PIPE,
        "bufsize": 0,
        "cwd": Path(__file__).parents[1],
    }
    processes = [
        subprocess.Popen([sys.executable, "-c", script, tmp_path], **popen_kwargs)
        for _ in range(2)
    ]
    for process in processes:
        process.stdout.readline()
    for process in processes:
        process.stdin.write(b"\n")
    assert sum(int(process.communicate(timeout=60)[0]) for process in processes) == 500
