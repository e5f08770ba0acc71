"""Tests for the cost of a batch per stored row of a keyed table. All rows are synthetic."""

from __future__ import annotations

import re
from bisect import bisect_right

import pytest
from pyspark.sql import DataFrameWriter

from orderwake.operators.versions import (
    VERSIONS,
    get_affected_ranges,
    get_affected_versions,
    build_versions,
)
from orderwake.schemas import TableSpec
from orderwake.sources.key_ranges import ROWS_PER_RANGE_SETTING, KeySpace
from orderwake.sources.tables import open_table
from tests.building import event, make_dataframe
from tests.comparing import physical_plan, rows, settings


def test_finds_affected_versions_in_single_table_scan(spark, place):
    changes = [("a", "c", 10), ("b", "u", 20), ("c", "d", 30), ("d", "c", 40)]
    history = [
        event(event_id, op, order_id, second)
        for order_id in range(1, 6)
        for event_id, op, second in changes
    ]
    table = open_table(spark, place("versions"), VERSIONS)
    table.overwrite(build_versions(make_dataframe(spark, history)))
    late_events = [
        event(order_id=order_id, second=second)
        for order_id, second in {1: 5, 2: 20, 3: 35, 4: 50}.items()
    ]
    affected_df = get_affected_versions(
        table.read(), get_affected_ranges(make_dataframe(spark, late_events))
    )

    assert len(re.findall(r"\) Scan parquet", physical_plan(affected_df))) == 1
    assert rows(affected_df, "order_id", "event_id", "unread_versions") == [
        *[(1, event_id, None) for event_id in "abcd"],
        *[(2, "b", 1), (2, "c", None), (2, "d", None)],
        *[(3, "c", 2), (3, "d", None)],
        (4, "d", 2),
    ]


def test_upsert_plan_has_no_interpreted_higher_order_functions(
    spark, place, monkeypatch
):
    table = open_table(spark, place("t"), TableSpec({"id": "bigint"}, key=("id",)))
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with settings(spark, {ROWS_PER_RANGE_SETTING: "100"}):
        assert table.upsert(spark.range(1000)) == (1000, 0, 0)
    (plan,) = plans
    assert table.file_count() > 2
    assert "lambdafunction" not in plan


@pytest.mark.parametrize("count", [1, 2, 3, 8, 9, 1000])
def test_key_range_assignment_matches_binary_search(spark, count):
    boundaries = range(0, 3 * (count - 1), 3)
    key_space = KeySpace({"id": "bigint"})
    result_df = key_space.with_range(
        spark.range(-2, 3 * count),
        "range",
        [key_space.lowest, *((boundary,) for boundary in boundaries)],
    )
    assert rows(result_df) == [
        (key, bisect_right(boundaries, key)) for key in range(-2, 3 * count)
    ]
