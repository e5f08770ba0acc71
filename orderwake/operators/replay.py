"""Rebuild the state table in a single pass, with the same result as merging the history batch by batch.

Orders are merged independently of each other, so instead of running a job per batch, each order's
changes are folded in commit order.

An order that appears in a large number of batches is folded slice by slice. For the merge, any
sequence of timestamped changes reduces to two: a delete at its maximum event time, followed by the
upsert that remains when it is applied to an empty state. These summaries determine each slice's
initial state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwake.functions.events import DELETE, PRECEDENCE
from orderwake.operators.events import get_latest_events, filter_valid_events
from orderwake.operators.merge import merge_action_sql
from orderwake.operators.slices import SLICE_COLUMN, slice_large_groups
from orderwake.schemas import STATE

# A typed NULL matching the change struct.
_NULL_CHANGE = "if(false, changes[0], NULL)"


def replay_batches(history: DataFrame) -> DataFrame:
    """Return the state table after replaying all batches. Rows with the same ``ingest_time`` form a batch."""
    changes = get_latest_events(
        filter_valid_events(history), per=["order_id", "ingest_time"]
    )
    slices = slice_large_groups(changes, ["order_id"], ["ingest_time"])
    slice_changes = _group_changes_by_slice(slices.rows)
    if slices.split_rows is None:
        final_states = slice_changes.withColumn("held", _fold_changes(_NULL_CHANGE))
    else:
        slice_changes = slice_changes.join(
            _compute_slice_initial_states(_group_changes_by_slice(slices.split_rows)),
            ["order_id", SLICE_COLUMN],
            "left",
        )
        # A row with a null event time never changes again, so the first slice to end with one sets the final state.
        is_frozen = "held IS NOT NULL AND held.event_time IS NULL"
        final_state_agg = F.expr(
            f"max_by(held, struct({is_frozen}, if({is_frozen}, -{SLICE_COLUMN}, {SLICE_COLUMN}))) AS held"
        )
        final_states = (
            slice_changes.withColumn("held", _fold_changes("start"))
            .groupBy("order_id")
            .agg(final_state_agg)
        )
    state_rows = final_states.selectExpr(
        "order_id", "inline(array_compact(array(held)))"
    )
    return state_rows.withColumnsRenamed(
        {"event_id": "last_event_id", "ingest_time": "updated_at"}
    ).select(*STATE.columns)


def _group_changes_by_slice(sliced_changes: DataFrame) -> DataFrame:
    """Return one row per order and slice, with its ``changes`` in commit order."""
    change = F.struct("ingest_time", *PRECEDENCE)
    return sliced_changes.groupBy("order_id", SLICE_COLUMN).agg(
        F.sort_array(F.collect_list(change)).alias("changes")
    )


def _fold_changes(initial_state: str) -> Column:
    """Apply ``changes`` to ``initial_state`` and return the change in effect, or null if no row remains."""
    action = merge_action_sql(
        "change", row_time="held.event_time", row_is_absent="held IS NULL"
    )
    next_state = f"CASE ({action}) WHEN 'stale' THEN held ELSE if(change.op = '{DELETE}', NULL, change) END"
    return F.expr(
        f"aggregate(changes, {initial_state}, (held, change) -> {next_state})"
    )


def _compute_slice_initial_states(slice_changes: DataFrame) -> DataFrame:
    """Compute each slice's initial state, assuming no earlier slice left a row with a null event time."""
    timestamped = slice_changes.withColumn(
        "changes", F.expr("filter(changes, change -> change.event_time IS NOT NULL)")
    )
    delete_change = (
        F.expr("get(changes, 0)")
        .withField("op", F.lit(DELETE))
        .withField("event_time", F.expr("array_max(changes.event_time)"))
    )
    summaries = timestamped.select(
        "order_id",
        SLICE_COLUMN,
        F.array_compact(F.array(delete_change, _fold_changes(_NULL_CHANGE))).alias(
            "digest"
        ),
    )
    preceding_window = (
        Window.partitionBy("order_id")
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_changes = summaries.withColumn(
        "changes", F.flatten(F.collect_list("digest").over(preceding_window))
    )
    return preceding_changes.select(
        "order_id", SLICE_COLUMN, _fold_changes(_NULL_CHANGE).alias("start")
    )
