"""Tests for the CDC merge rules, applied batch by batch and replayed in one pass."""

from __future__ import annotations

import random
from itertools import groupby
from operator import itemgetter

import pytest

from orderwake.functions.events import PRECEDENCE
from orderwake.operators.merge import apply_changes
from orderwake.operators.replay import replay_batches
from orderwake.operators.slices import ROWS_PER_SLICE_SETTING
from orderwake.schemas import STATE
from orderwake.session import checkpoint_dataframe
from orderwake.sources.tables import read_table
from orderwake.streaming.ingest import start_ingest
from tests.building import event, make_dataframe, send
from tests.comparing import rows, settings

# Each value is (event spec, expected last_event_id). Events are written as id:op@second and "|" separates batches.
CASES = {
    "newer update": ("a:c@1 | b:u@2", "b"),
    "stale update": ("a:c@2 | b:u@1", "a"),
    "update of an unknown order": ("a:u@1", "a"),
    "delete": ("a:c@1 | b:d@2", None),
    "delete at the same time": ("a:c@1 | b:d@1", None),
    "stale delete": ("a:c@2 | b:d@1", "a"),
    "delete of an unknown order": ("a:d@1", None),
    "late update brings the order back": ("a:c@1 | c:d@3 | b:u@2", "b"),
    "late update in the batch of the delete": ("a:c@1 c:d@3 b:u@2", None),
    "tie inside a batch goes by id as text": ("e9:u@1 e10:u@1", "e9"),
    "tie across batches goes by arrival": ("z:u@1 | a:u@1", "a"),
    "a row without a time is frozen": ("a:c@ | b:u@2 | c:d@3", "a"),
    "an event without a time ranks last": ("z:u@ a:u@1", "a"),
    "an event without a time cannot update": ("a:c@1 | b:u@", "a"),
    "only lower-case d deletes": ("a:c@1 | b:D@2", "b"),
}

EXPECTED = sorted(
    (name, last_event_id) for name, (_, last_event_id) in CASES.items() if last_event_id
)


def build_case_batches() -> list[list[dict]]:
    """Build three event batches from CASES, with one order per case and the case name as its status."""
    batches = [[], [], []]
    for order_id, (name, (case_spec, _)) in enumerate(CASES.items()):
        for batch_id, batch_spec in enumerate(case_spec.split("|")):
            for event_spec in batch_spec.split():
                event_id, op, second = event_spec.replace("@", ":").split(":")
                second = int(second) if second else None
                batches[batch_id].append(
                    event(event_id, op, order_id, second, batch_id, status=name)
                )
    return batches


def merge_sequentially(history: list[dict]) -> list[dict]:
    state = {}
    group_key = itemgetter("ingest_time", "order_id")
    for (_, order_id), events in groupby(sorted(history, key=group_key), group_key):
        change = max(
            events,
            key=lambda row: [(row[name] is not None, row[name]) for name in PRECEDENCE],
        )
        current = state.get(order_id)
        if current is None or (
            current["event_time"]
            and change["event_time"]
            and change["event_time"] >= current["event_time"]
        ):
            state[order_id] = None if change["op"] == "d" else change
    return [
        row | {"last_event_id": row["event_id"], "updated_at": row["ingest_time"]}
        for row in state.values()
        if row
    ]


def test_merge_rules_on_dataframes(spark):
    state_df = make_dataframe(spark, [], STATE.columns)
    for batch in build_case_batches():
        state_df = checkpoint_dataframe(
            apply_changes(state_df, make_dataframe(spark, batch))
        )
    assert rows(state_df, "status", "last_event_id") == EXPECTED


def test_merge_rules_in_ingest_job(spark, topic, subscription, place):
    for batch in build_case_batches():
        send(topic, batch)
        start_ingest(
            spark, subscription, place("history"), place("state"), place("letters")
        ).awaitTermination()
    assert (
        rows(read_table(spark, place("state")), "status", "last_event_id") == EXPECTED
    )
    assert (
        rows(
            replay_batches(read_table(spark, place("history"))),
            "status",
            "last_event_id",
        )
        == EXPECTED
    )


def test_update_overwrites_values_with_nulls(spark):
    state_df = apply_changes(
        make_dataframe(spark, [], STATE.columns),
        make_dataframe(spark, [event("a", second=1)]),
    )
    null_update = event("b", second=2, user_id=None, amount=None, status=None)
    assert rows(
        apply_changes(state_df, make_dataframe(spark, [null_update])),
        "user_id",
        "amount",
        "status",
    ) == [(None, None, None)]


@pytest.mark.parametrize("rows_per_slice", [1, 3, 10, 1_000_000])
def test_replay_matches_sequential_merge(spark, rows_per_slice):
    rng = random.Random(rows_per_slice)
    history = [
        event(
            f"e{i}",
            rng.choice("uud"),
            order_id=rng.randrange(300),
            second=None if rng.random() < 0.12 else rng.randrange(8),
            batch=rng.randrange(60),
        )
        for i in range(6000)
    ]
    with settings(spark, {ROWS_PER_SLICE_SETTING: str(rows_per_slice)}):
        replayed_rows = rows(replay_batches(make_dataframe(spark, history)))
    assert replayed_rows == rows(
        make_dataframe(spark, merge_sequentially(history), STATE.columns)
    )
