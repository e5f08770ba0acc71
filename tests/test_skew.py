"""Sliced windows and skew-aware joins must match the built-in equivalents while avoiding task skew."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderwake.functions.files import row_id
from orderwake.operators import slices
from orderwake.operators.hot_keys import (
    build_hot_key_predicate,
    left_join_skewed,
    with_key_totals,
)
from orderwake.operators.slices import (
    ROWS_PER_SLICE_SETTING,
    SLICE_COLUMN,
    find_split_points,
    slice_by,
    slice_large_groups,
)
from tests.comparing import rows, settings


@pytest.fixture
def skewed(spark):
    """Yield 30,000 rows with a third on key 0 and quadratically increasing positions."""
    with settings(spark, {ROWS_PER_SLICE_SETTING: "200"}):
        yield spark.range(30_000).selectExpr(
            "if(id % 3 = 0, 0, id % 4999) AS key",
            "id * id AS position",
            "nullif(id % 11, 5) AS value",
        )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("method", ["sampled", "labelled"])
def test_scan_matches_builtin_window(skewed, keys, method):
    if method == "sampled":
        sliced = slice_large_groups(skewed, keys, ["position"])
    else:
        sliced = slice_by(skewed, keys, ["position"], F.expr("position div 10000000"))
    actual_df = sliced.scan(
        a=slices.lag_value("position"),
        b=slices.lead_value("position"),
        c=slices.sum_preceding("value"),
        d=slices.max_preceding("value"),
    )
    window = Window.partitionBy(*keys).orderBy("position")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_columns = {
        "a": F.lag("position").over(window),
        "b": F.lead("position").over(window),
        "c": F.zeroifnull(F.sum("value").over(preceding_window)),
        "d": F.max("value").over(preceding_window),
    }
    assert rows(actual_df) == rows(skewed.withColumns(expected_columns))


def test_hot_key_is_split_into_small_slices(skewed):
    slice_sizes_df = (
        slice_large_groups(skewed, ["key"], ["position"])
        .rows.groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 1500


def test_hot_key_with_duplicate_rows_is_detected_and_split(spark, skewed, place):
    skewed.withColumn("position", F.expr("if(key = 0, 0, position)")).write.parquet(
        place("rows")
    )
    df = spark.read.parquet(place("rows")).select("key", "position", row_id())
    slice_sizes_df = (
        slice_large_groups(df, ["key"], ["position"])
        .rows.groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 4000
    assert df.where(~build_hot_key_predicate(df, "key")).where("key = 0").isEmpty()


def test_uniformly_distributed_keys_are_not_split(spark):
    assert (
        find_split_points(
            spark.range(200_000).selectExpr("id div 4 AS key", "id"), ["key"], ["id"]
        )
        is None
    )


def test_split_point_count_is_bounded(spark):
    with settings(spark, {ROWS_PER_SLICE_SETTING: "1"}):
        assert (
            find_split_points(spark.range(100_000), [], ["id"]).size
            == slices.MAX_SPLIT_POINTS
        )


def test_skewed_join_matches_builtin_join(spark, skewed):
    left_df = skewed.withColumn("key", F.expr("if(value = 1, NULL, key)"))
    lookup_df = spark.range(0, 5000, 2).selectExpr("id AS key", "-id AS found")
    assert rows(left_join_skewed(left_df, lookup_df, "key")) == rows(
        left_df.join(lookup_df, "key", "left")
    )


def test_key_totals_match_builtin_window(skewed):
    expected_df = skewed.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert rows(with_key_totals(skewed, "key", total=F.sum("value"))) == rows(
        expected_df
    )
