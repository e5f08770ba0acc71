"""Window functions over skewed groups that are too large for one task.

``Window.partitionBy(key)`` sends all rows of a key to one task. This module splits a large group
into slices along its sort order. The window runs within each slice, and values from other slices
come from a table with one summary row per slice. Results match those of a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from orderwake.functions.files import ROW_ID

SLICE_COLUMN = "_slice"

# Session setting for the mean number of rows in a slice.
ROWS_PER_SLICE_SETTING = "spark.orderwake.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 20_000

# One row is sampled per slice. A group counts as large if it has at least this many samples.
MIN_SAMPLES = 3

# Split points are sent to every executor, so their number is capped. Beyond the cap, slices grow instead.
MAX_SPLIT_POINTS = 16_383

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class SlicedWindowFunction(NamedTuple):
    """A window function that can be evaluated over a group split into slices.

    ``over`` applies the function, first to ``value`` within a slice, then across slices to the
    per-slice aggregate ``summarise(value, position)``. ``combine`` merges the two results; the
    second is null for a group with a single slice.
    """

    value: Column | str
    over: Callable[[Column | str, WindowSpec], Column]
    summarise: Callable[[Column | str, Column], Column]
    combine: Callable[[Column, Column], Column]


def lag_value(value: Column | str) -> SlicedWindowFunction:
    """Get ``value`` from the previous row, or null if there is none. Wrap nullable values in a struct."""
    return SlicedWindowFunction(
        value, lambda column, window: F.lag(column).over(window), F.max_by, F.coalesce
    )


def lead_value(value: Column | str) -> SlicedWindowFunction:
    """Get ``value`` from the next row, or null if there is none. Wrap nullable values in a struct."""
    return SlicedWindowFunction(
        value, lambda column, window: F.lead(column).over(window), F.min_by, F.coalesce
    )


def sum_preceding(value: Column | str) -> SlicedWindowFunction:
    """Sum ``value`` over the preceding rows, defaulting to zero."""
    return SlicedWindowFunction(
        value,
        over=lambda column, window: F.zeroifnull(
            F.sum(column).over(_with_preceding_frame(window))
        ),
        summarise=lambda column, position: F.sum(column),
        combine=lambda within_slice, cross_slice: within_slice
        + F.zeroifnull(cross_slice),
    )


def max_preceding(value: Column | str) -> SlicedWindowFunction:
    """Get the maximum ``value`` over the preceding rows, or null if there is none."""
    return SlicedWindowFunction(
        value,
        over=lambda column, window: F.max(column).over(_with_preceding_frame(window)),
        summarise=lambda column, position: F.max(column),
        combine=F.greatest,
    )


def _with_preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class SlicedRows:
    """Rows labelled with a ``SLICE_COLUMN`` that is non-decreasing along ``order`` within a group.

    Keys must not be null. ``split_rows`` are the rows of the groups that may span several
    slices, or None if no group does.
    """

    rows: DataFrame
    split_rows: DataFrame | None
    keys: Sequence[str]
    order: Sequence[str]

    def scan(self, **window_funcs: SlicedWindowFunction) -> DataFrame:
        """Add one column per window function. Ties in ``order`` are broken arbitrarily."""
        slice_window = Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)
        df = self.rows.withColumns(
            {
                name: func.over(func.value, slice_window)
                for name, func in window_funcs.items()
            }
        )
        if self.split_rows is None:
            return df.drop(SLICE_COLUMN)

        position = F.struct(*self.order)
        summaries = self.split_rows.groupBy(*self.keys, SLICE_COLUMN).agg(
            *(
                func.summarise(func.value, position).alias(name)
                for name, func in window_funcs.items()
            )
        )
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        aliases = {name: f"_outside_{name}" for name in window_funcs}
        cross_slice_results = summaries.select(
            *self.keys,
            SLICE_COLUMN,
            *(
                func.over(name, cross_slice_window).alias(aliases[name])
                for name, func in window_funcs.items()
            ),
        )
        combined = {
            name: func.combine(F.col(name), F.col(aliases[name]))
            for name, func in window_funcs.items()
        }
        return (
            df.join(cross_slice_results, [*self.keys, SLICE_COLUMN], "left")
            .withColumns(combined)
            .drop(SLICE_COLUMN, *aliases.values())
        )


class SplitPoints(NamedTuple):
    """Slice boundaries for the large groups, and a predicate that matches all their rows.

    ``positions`` is a constant, sorted array of ``size`` structs of the key and order columns.
    """

    positions: Column
    size: int
    is_large_group: Column


def rows_per_slice(df: DataFrame) -> int:
    """Return the target number of rows per slice from the session config."""
    return int(
        df.sparkSession.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE))
    )


def key_fingerprint_sql(df: DataFrame, keys: Sequence[str]) -> str:
    """Build SQL that hashes the keys. A single bigint key is used as is, to allow Parquet data skipping."""
    if len(keys) == 1 and (keys[0], "bigint") in df.dtypes:
        return keys[0]
    return f"xxhash64({', '.join(keys) or 'NULL'})"


def slice_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], slice_expr: Column
) -> SlicedRows:
    """Slice by an expression that is known to give small slices, such as the day of a batch."""
    labelled = df.withColumn(SLICE_COLUMN, slice_expr)
    return SlicedRows(labelled, labelled, keys, order_by)


def slice_large_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SlicedRows:
    """Detect large groups and split them into slices of similar size, regardless of value distribution.

    This runs one job over the key and order columns, with no further overhead if no group is large.
    Rows that tie on ``order_by`` stay in one slice, unless a ``ROW_ID`` is available as a tiebreaker.
    """
    split_columns = [*order_by, ROW_ID] if ROW_ID in df.columns else order_by
    split_points = find_split_points(df, keys, split_columns)
    if split_points is None:
        return SlicedRows(df.withColumn(SLICE_COLUMN, F.lit(0)), None, keys, order_by)
    labelled = df.withColumn(
        SLICE_COLUMN, _compute_slice_index(split_points, keys, split_columns)
    )
    return SlicedRows(
        labelled, labelled.where(split_points.is_large_group), keys, order_by
    )


def _compute_slice_index(
    split_points: SplitPoints, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Count the split points at or before each row by binary search. Rows of small groups get zero."""
    columns = [*keys, *order_by]

    def search_step(index: Column, step: Column) -> Column:
        probe = index + step
        # Comparing whole structs is slow, and comparing the keys and first order column is nearly always enough.
        should_advance = F.try_element_at(split_points.positions, probe) <= F.struct(
            *columns
        )
        for name in reversed(columns[: len(keys) + 1]):
            split_value = F.try_element_at(split_points.positions[name], probe)
            row_value = F.col(name)
            should_advance = F.when(
                split_value != row_value, split_value < row_value
            ).otherwise(should_advance)
        return F.when(should_advance, probe).otherwise(index)

    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(split_points.size.bit_length()))
    )
    slice_index = F.aggregate(F.expr(f"array({steps})"), F.lit(0), search_step)
    return F.zeroifnull(F.when(split_points.is_large_group, slice_index))


def find_split_points(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SplitPoints | None:
    """Uniformly sample up to ``MAX_SPLIT_POINTS`` rows of the large groups; return None if there are none.

    Rows are sampled by hash, a filter that Spark pushes below any aggregation that produced them.
    Split points only affect load balancing, never the results. They are returned as a constant,
    so that every task and every retry uses the same boundaries.
    """
    columns = [*keys, *order_by]
    row_hash = f"shiftrightunsigned(xxhash64({', '.join(columns)}), 1)"
    sampled = (
        df.where(f"{row_hash} <= {(2**63 - 1) // rows_per_slice(df)}")
        .selectExpr(*columns)
        .distinct()
    )
    fingerprint = key_fingerprint_sql(df, keys)
    count, positions_json, large_group_fingerprints = (
        sampled.orderBy(F.expr(row_hash))
        .limit(MAX_SPLIT_POINTS)
        .withColumn("_draws", F.count("*").over(Window.partitionBy(*keys)))
        .where(f"_draws >= {MIN_SAMPLES}")
        .agg(
            F.count("*"),
            F.to_json(F.collect_list(F.struct(*columns)), _LOSSLESS_JSON_OPTIONS),
            F.expr(f"array_join(collect_set(string({fingerprint})), ', ')"),
        )
        .first()
    )
    if not count:
        return None
    positions = F.sort_array(
        F.from_json(
            F.lit(positions_json), ArrayType(sampled.schema), _LOSSLESS_JSON_OPTIONS
        )
    )
    return SplitPoints(
        positions, count, F.expr(f"{fingerprint} IN ({large_group_fingerprints})")
    )
