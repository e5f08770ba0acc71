"""Estimates must stay within their error bounds of exact counts computed in plain Python."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from orderwake.operators.codec import decode
from orderwake.operators.sketches import (
    build_daily_sketches,
    estimate_date_range_counts,
)
from orderwake.plans import estimates
from orderwake.plans.export import ExportReader
from tests.building import make_edge_case_tables, write_export
from tests.comparing import rows


@pytest.fixture(scope="module", params=["awkward", "sf0.1"])
def data_dir(request, exports, tmp_path_factory):
    if request.param == "awkward":
        return write_export(
            tmp_path_factory.mktemp("export"), **make_edge_case_tables(seed=5)
        )
    return str(exports / request.param)


def about(values):
    return pytest.approx(len(set(values) - {None}), rel=0.025)


def test_distinct_counts_per_day_week_and_date_range(spark, data_dir):
    history_df = ExportReader(spark, data_dir).history().where("event_time IS NOT NULL")
    orders_by_day = defaultdict(list)
    users_by_day = defaultdict(list)
    for event_time, order_id, user_id in rows(
        history_df, "event_time", "order_id", "user_id"
    ):
        orders_by_day[event_time.date()].append(order_id)
        users_by_day[event_time.date()].append(user_id)

    def get_trailing_week(values_by_day, last_day):
        return [
            value
            for offset in range(7)
            for value in values_by_day.get(last_day - timedelta(offset), [])
        ]

    assert rows(estimates.approx_distinct_orders_users(spark, data_dir)) == [
        (
            day,
            len(orders_by_day[day]),
            about(orders_by_day[day]),
            about(users_by_day[day]),
            about(get_trailing_week(users_by_day, day)),
        )
        for day in sorted(orders_by_day)
    ]
    end_date = date(2025, 3, 11)
    assert rows(
        estimate_date_range_counts(
            build_daily_sketches(history_df), end_date - timedelta(6), end_date
        )
    ) == [
        (
            len(get_trailing_week(orders_by_day, end_date)),
            about(get_trailing_week(orders_by_day, end_date)),
            about(get_trailing_week(users_by_day, end_date)),
        )
    ]


def test_lag_quantiles_are_within_rank_error(spark, data_dir):
    history_df = ExportReader(spark, data_dir).history().where("event_time IS NOT NULL")
    lags_by_hour = defaultdict(list)
    for ingest_time, event_time in rows(history_df, "ingest_time", "event_time"):
        hour = ingest_time.replace(minute=0, second=0, microsecond=0)
        lags_by_hour[hour].append(
            (ingest_time - event_time) // timedelta(milliseconds=1)
        )

    result = rows(estimates.approx_ingest_lag_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == [
        (hour, len(lags_by_hour[hour]), max(lags_by_hour[hour]))
        for hour in sorted(lags_by_hour)
    ]
    for hour, count, _, *quantiles in result:
        sorted_lags = sorted(lags_by_hour[hour])
        rank_tolerance = count / 1000 + 1
        assert quantiles == sorted(quantiles)
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles):
            assert lag in sorted_lags
            assert (
                bisect_left(sorted_lags, lag) + 1 - rank_tolerance
                <= probability * count
                <= bisect_right(sorted_lags, lag) + rank_tolerance
            )


def test_finds_all_hot_keys_and_excludes_infrequent_keys(spark, data_dir):
    events = rows(
        decode(ExportReader(spark, data_dir).messages()), "order_id", "user_id"
    )
    exact_counts = Counter(
        (field, str(value))
        for row in events
        for field, value in zip(("order_id", "user_id"), row)
        if value is not None
    )
    estimated_counts = {
        (field, value): count
        for field, value, count in rows(estimates.approx_hot_keys(spark, data_dir))
    }
    assert (
        estimated_counts.keys()
        >= {key for key, count in exact_counts.items() if count >= len(events) / 100}
        != set()
    )
    for key, estimate in estimated_counts.items():
        assert exact_counts[key] >= len(events) / 200
        assert abs(estimate - exact_counts[key]) <= len(events) / 1000
