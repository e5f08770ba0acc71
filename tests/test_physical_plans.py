"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from orderwake.models.delivery import _extract_shipments
from orderwake.operators.codec import decode
from orderwake.operators.events import filter_valid_events
from orderwake.operators.lateness import overtaken_events
from orderwake.operators.lifecycle import funnel_by_day, transitions
from orderwake.operators.slices import ROWS_PER_SLICE_SETTING
from orderwake.plans.export import Sandbox
from orderwake.plans.history import latest_event_per_order, state_as_of
from orderwake.plans.lifecycle import order_milestones, top_users_per_day
from tests.comparing import physical_plan, settings


@pytest.fixture
def data_dir(exports):
    return str(exports / "sf0.001")


def test_validation_does_not_reparse_json(spark, data_dir):
    assert (
        physical_plan(
            filter_valid_events(decode(Sandbox(spark, data_dir).messages()))
        ).count("from_json(")
        == 1
    )


def test_latest_event_uses_partial_aggregation_and_single_shuffle(spark, data_dir):
    plan = physical_plan(latest_event_per_order(spark, data_dir))
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert "partial_max" in plan


def test_time_filter_is_pushed_down(spark, data_dir):
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(ingest_time",
        physical_plan(state_as_of(spark, data_dir)),
    )


def test_unused_columns_are_pruned(spark, data_dir):
    assert "user_id" not in physical_plan(order_milestones(spark, data_dir))


def test_top_users_uses_partial_window_group_limit(spark, data_dir):
    assert "row_number(), 10, Partial" in physical_plan(
        top_users_per_day(spark, data_dir)
    )


@pytest.mark.parametrize(
    "operator", [funnel_by_day, _extract_shipments, transitions, overtaken_events]
)
def test_hot_key_adds_one_scan_with_order_id_pushdown(spark, data_dir, operator):
    with settings(spark, {ROWS_PER_SLICE_SETTING: "5"}):
        plan = physical_plan(operator(Sandbox(spark, data_dir).history()))
    assert len(re.findall(r"\) Scan parquet", plan)) == 2
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(order_id", plan)
