"""Tests for model accuracy on held-out orders, data leakage and edge-case input."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderwake.functions.events import PRECEDENCE, time_if_status
from orderwake.models.cancellation import predict_cancellation_risk
from orderwake.models.delivery import predict_transit_times
from orderwake.models.outcomes import compute_outcome_probabilities
from orderwake.models.segments import segment_users
from orderwake.models.volume import forecast_volume
from orderwake.operators.events import (
    filter_timestamped_events,
    filter_timestamped_upserts,
)
from orderwake.operators.lifecycle import compute_milestones
from orderwake.plans.estimates import (
    CANCELLATION_CUTOFF,
    DELIVERY_CUTOFF,
    VOLUME_CUTOFF,
)
from orderwake.plans.export import ExportReader
from orderwake.schemas import STATE
from tests.building import at, make_edge_case_tables, event, make_dataframe
from tests.comparing import assert_same_rows, rows


@pytest.fixture
def small(spark, exports):
    return ExportReader(spark, str(exports / "sf0.01"))


@pytest.fixture
def awkward(spark):
    return make_dataframe(spark, make_edge_case_tables(seed=6)["orders_bronze"])


def truncate_history_at_first_status(history_df, status, cutoff):
    """Return all rows before the cutoff, plus each order's rows up to and including its first ``status``."""
    first_status_df = (
        filter_timestamped_upserts(history_df)
        .groupBy("order_id")
        .agg(F.min(time_if_status(status)).alias("first"))
    )
    is_visible = (F.col("event_time") < cutoff) | F.expr("event_time <= first")
    return (
        history_df.join(first_status_df, "order_id", "left")
        .where(is_visible)
        .repartition(5)
    )


def test_cancellation_risk_ranks_held_out_orders_without_leakage(small):
    scored_df = predict_cancellation_risk(small.history(), CANCELLATION_CUTOFF)
    cancelled, risk = map(np.array, zip(*rows(scored_df, "cancelled", "risk")))
    auc = (pd.Series(risk).rank()[cancelled].mean() - (cancelled.sum() + 1) / 2) / (
        ~cancelled
    ).sum()
    assert auc > 0.68
    point_in_time_df = predict_cancellation_risk(
        truncate_history_at_first_status(
            small.history(), "CREATED", CANCELLATION_CUTOFF
        ),
        CANCELLATION_CUTOFF,
    )
    assert rows(point_in_time_df, "order_id", "risk") == rows(
        scored_df, "order_id", "risk"
    )


def test_transit_predictions_beat_median_baseline_without_leakage(small):
    predictions_df = predict_transit_times(small.history(), DELIVERY_CUTOFF)
    delivered_df = predictions_df.where("actual_hours IS NOT NULL")
    actual, predicted = np.array(
        rows(delivered_df, "actual_hours", "predicted_hours")
    ).T
    train_milestones_df = compute_milestones(
        small.history().where(F.col("event_time") < DELIVERY_CUTOFF)
    )
    transit_intervals = rows(
        train_milestones_df.where("delivered_at >= shipped_at"),
        "shipped_at",
        "delivered_at",
    )
    median = np.median(
        [(end - start) / timedelta(hours=1) for start, end in transit_intervals]
    )
    assert np.abs(actual - predicted).mean() < 0.8 * np.abs(actual - median).mean()
    point_in_time_df = predict_transit_times(
        truncate_history_at_first_status(small.history(), "SHIPPING", DELIVERY_CUTOFF),
        DELIVERY_CUTOFF,
    )
    assert rows(point_in_time_df, "order_id", "predicted_hours") == rows(
        predictions_df, "order_id", "predicted_hours"
    )


def test_forecast_beats_weekly_mean_baseline_without_leakage(spark, exports):
    history_df = ExportReader(spark, str(exports / "sf0.1")).history()
    result = rows(forecast_volume(history_df, VOLUME_CUTOFF))
    orders_per_hour = Counter(
        created_at.replace(minute=0, second=0, microsecond=0)
        for (created_at,) in rows(compute_milestones(history_df), "created_at")
        if created_at
    )
    hours = [
        VOLUME_CUTOFF.replace(tzinfo=None) + timedelta(hours=hour)
        for hour in range(-168, 72)
    ]
    assert [row[:2] for row in result] == [
        (hour, orders_per_hour[hour]) for hour in hours[168:]
    ]

    actual, forecast = np.array([row[1:] for row in result]).T
    weekly_mean = np.mean([orders_per_hour[hour] for hour in hours[:168]])
    assert np.abs(actual - forecast).mean() < 0.25 * np.abs(actual - weekly_mean).mean()
    point_in_time_rows = rows(
        forecast_volume(
            history_df.where(F.col("event_time") < VOLUME_CUTOFF), VOLUME_CUTOFF
        )
    )
    assert [row[2] for row in point_in_time_rows] == list(forecast)


@pytest.mark.parametrize("cutoff_day", [-30_000, -8, -6])
def test_models_handle_edge_cases_and_empty_training_set(awkward, cutoff_day):
    cutoff = at(cutoff_day * 86_400)
    history_df = awkward.withColumn("order_id", F.xxhash64("order_id", "event_id"))
    risks = rows(predict_cancellation_risk(history_df, cutoff), "risk")
    assert risks and all(0 <= risk <= 1 for (risk,) in risks)
    for predictions_df in (
        predict_transit_times(history_df, cutoff),
        forecast_volume(history_df, cutoff),
    ):
        values = rows(predictions_df, predictions_df.columns[-1])
        assert values and all(0 <= value < float("inf") for (value,) in values)


def test_models_train_on_single_order(spark):
    milestones = [("CREATED", -7200), ("SHIPPING", -7200), ("DELIVERED", -3600)]
    events = [
        event(order_id=n, second=second + n * 86_400, status=status)
        for status, second in milestones
        for n in (0, 1)
    ]
    history_df = make_dataframe(spark, events)
    assert rows(predict_cancellation_risk(history_df, at(0)), "order_id", "risk") == [
        (1, pytest.approx(0, abs=0.1))
    ]
    assert rows(
        predict_transit_times(history_df, at(0)), "order_id", "predicted_hours"
    ) == [(1, pytest.approx(1, rel=0.05))]


def test_segments_are_compact_converged_and_deterministic(small):
    users = rows(segment_users(small.state()))
    orders_by_user = defaultdict(list)
    as_of = max(rows(small.state(), "updated_at"))[0]
    user_orders_df = small.state().where("user_id IS NOT NULL")
    for user_id, amount, updated_at in rows(
        user_orders_df, "user_id", "amount", "updated_at"
    ):
        orders_by_user[user_id].append((max(amount or 0, 0), (as_of - updated_at).days))
    assert [row[:4] for row in users] == [
        (
            user,
            len(orders),
            sum(spend for spend, _ in orders),
            min(recency for _, recency in orders),
        )
        for user, orders in sorted(orders_by_user.items())
    ]

    order_count, spend, recency, labels = np.array([row[1:] for row in users]).T
    features = np.column_stack([np.log(order_count), np.log1p(spend), recency])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() > 0.99
    assert ((features - centroids[labels]) ** 2).sum() < 0.38 * (features**2).sum()
    assert rows(segment_users(small.state().repartition(7))) == users


def test_identical_users_share_a_segment(spark):
    orders = [
        event(order_id=n, user_id=f"u{n}", amount=None, updated_at=at(0))
        for n in range(3)
    ]
    state_df = make_dataframe(spark, orders, STATE.columns)
    assert rows(segment_users(state_df), "spend", "segment") == [(0, 0)] * 3


def compute_absorption_probabilities(history_df):
    """Approximate Markov chain absorption probabilities by raising the transition matrix to the power 2^40."""
    paths_by_order = defaultdict(list)
    for order_id, _, _, op, status, *_ in dict.fromkeys(
        rows(filter_timestamped_events(history_df), "order_id", *PRECEDENCE)
    ):
        absorbing_state = (
            2 if op == "d" else {"DELIVERED": 0, "CANCELLED": 1}.get(status)
        )
        if not paths_by_order[order_id] or paths_by_order[order_id][-1] not in (
            0,
            1,
            2,
        ):
            paths_by_order[order_id].append(
                status if absorbing_state is None else absorbing_state
            )
    transition_counts = Counter(
        pair for path in paths_by_order.values() for pair in pairwise(path)
    )
    states = list(
        dict.fromkeys(
            [0, 1, 2, *(state for pair in transition_counts for state in pair)]
        )
    )
    count_matrix = np.array(
        [[transition_counts[source, target] for target in states] for source in states],
        dtype=float,
    )
    row_totals = count_matrix.sum(axis=1)
    transition_matrix = np.where(
        row_totals[:, None] > 0,
        count_matrix / np.maximum(row_totals, 1)[:, None],
        np.eye(len(states)),
    )
    limiting_matrix = np.linalg.matrix_power(transition_matrix, 2**40)
    result = [
        (state, int(row_totals[i]), *limiting_matrix[i, :3].tolist())
        for i, state in enumerate(states)
        if row_totals[i]
    ]
    return sorted(result, key=lambda row: (row[0] is not None, row[0]))


def test_outcome_probabilities_match_matrix_power_reference(small, awkward):
    for history_df in (small.history(), awkward):
        assert_same_rows(
            rows(compute_outcome_probabilities(history_df)),
            compute_absorption_probabilities(history_df),
        )


@pytest.mark.parametrize("statuses_per_block", [2, 256])
def test_outcome_probabilities_with_self_loops_closed_cycles_and_dead_ends(
    spark, statuses_per_block
):
    paths = [
        "A A B DELIVERED A",
        "A B CANCELLED",
        "B A dead-end",
        "A trap1 trap2 trap1",
        "self self",
        "B CANCELLED",
    ]
    history_df = make_dataframe(
        spark,
        [
            event(order_id=order_id, second=second, status=status)
            for order_id, path in enumerate(paths)
            for second, status in enumerate(path.split())
        ],
    )
    assert_same_rows(
        rows(compute_outcome_probabilities(history_df, statuses_per_block)),
        compute_absorption_probabilities(history_df),
    )


def test_outcome_probabilities_with_many_statuses_and_slow_absorption(spark):
    paths = [
        ["A", "B"] * 1000 + [terminal_status]
        for terminal_status in ("DELIVERED", "DELIVERED", "DELIVERED", "CANCELLED")
    ]
    paths += [["A", f"note {i}", "B"] for i in range(1600)]
    steps = [
        (order_id, second, status)
        for order_id, path in enumerate(paths)
        for second, status in enumerate(path)
    ]
    history_df = make_dataframe(
        spark,
        [
            event(order_id=order_id, second=second, status=status)
            for order_id, second, status in steps
        ],
    )
    probabilities = rows(
        compute_outcome_probabilities(history_df),
        "p_delivered",
        "p_cancelled",
        "p_deleted",
    )
    assert_same_rows(probabilities, [(0.75, 0.25, 0.0)] * 1602)


def test_forecast_downweights_older_days(spark):
    def forecast_first_hour(*order_counts_by_age):
        ages = [
            age for age, order_count in order_counts_by_age for _ in range(order_count)
        ]
        history_df = make_dataframe(
            spark,
            [
                event(order_id=order_id, second=-86_400 * age)
                for order_id, age in enumerate(ages)
            ],
        )
        return rows(forecast_volume(history_df, at(0)))[0][-1]

    assert forecast_first_hour((7, 4)) == 4
    assert forecast_first_hour((7, 4), (63, 9)) == 5
