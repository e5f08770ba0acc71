"""Rules for merging change events into the state table, which holds one row per live order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwake.functions.events import CREATE, DELETE, UPDATE, precedence_key
from orderwake.operators.events import get_latest_events, filter_valid_events
from orderwake.schemas import STATE

WRITING_ACTIONS = ("insert", "update", "delete")

_ROW_ABSENT_SQL = "old.order_id IS NULL"
_SAME_VALUES_SQL = """(old.user_id <=> new.user_id AND old.amount <=> new.amount AND old.status <=> new.status
    AND old.event_time <=> new.event_time AND old.last_event_id <=> new.event_id)"""


def merge_action_sql(event: str, row_time: str, row_is_absent: str) -> str:
    """Build the SQL expression that chooses the merge action for an event struct and its state row.

    An existing row changes only if both timestamps are non-null and the event is not older, so a
    row with a null timestamp never changes. Deletes leave no tombstone, so an older update that
    arrives after a delete reinserts the order.
    """
    return f"""CASE
        WHEN {row_is_absent} THEN if({event}.op = '{DELETE}', 'ignore', 'insert')
        WHEN {event}.event_time >= {row_time} THEN if({event}.op = '{DELETE}', 'delete', 'update')
        ELSE 'stale'
    END"""


_MERGE_ACTION_SQL = merge_action_sql(
    "new", row_time="old.event_time", row_is_absent=_ROW_ABSENT_SQL
)


def plan_merge(state: DataFrame, events: DataFrame) -> DataFrame:
    """Return a batch's merge plan: ``order_id``, state row ``old``, latest valid event ``new`` and ``action``."""
    return _join_latest_events_to_state(state, events, "left").withColumn(
        "action", F.expr(_MERGE_ACTION_SQL)
    )


def plan_repair(state: DataFrame, history: DataFrame) -> DataFrame:
    """Plan a full-history merge. Unlike ``plan_merge``, overwrite rows with a null event time and skip unchanged rows."""
    action_sql = f"""CASE
        WHEN old.event_time IS NOT NULL AND (new.event_time >= old.event_time) IS NOT TRUE THEN 'stale'
        WHEN new.op = '{DELETE}' THEN if({_ROW_ABSENT_SQL}, 'ignore', 'delete')
        WHEN {_ROW_ABSENT_SQL} THEN 'insert'
        WHEN {_SAME_VALUES_SQL} THEN 'ignore'
        ELSE 'update'
    END"""
    return _join_latest_events_to_state(state, history, "left").withColumn(
        "action", F.expr(action_sql)
    )


def plan_reset(
    state: DataFrame, withdrawn_events: DataFrame, remaining_events: DataFrame
) -> DataFrame:
    """Return the state row ``old``, the ``action`` and the new row's fields for each order with valid withdrawn events.

    The new row is the order's latest remaining event, even if it is older. If that is a delete, there is no new row.
    """
    affected_orders = (
        filter_valid_events(withdrawn_events)
        .groupBy("order_id")
        .agg(F.expr("count(*) AS withdrawn_rows"))
    )
    latest = (
        filter_valid_events(remaining_events)
        .groupBy("order_id")
        .agg(F.max(precedence_key()).alias("new"))
    )
    action_sql = f"""CASE
        WHEN {_ROW_ABSENT_SQL} THEN if(new IS NULL, 'unchanged', 'inserted')
        WHEN new IS NULL THEN 'removed'
        ELSE if({_SAME_VALUES_SQL}, 'unchanged', 'replaced')
    END"""
    return (
        affected_orders.join(latest.where(f"new.op <> '{DELETE}'"), "order_id", "left")
        .join(state.selectExpr("order_id", "struct(*) AS old"), "order_id", "left")
        .selectExpr(
            "* EXCEPT (new)",
            f"{action_sql} AS action",
            "new.*",
            "new.event_id AS last_event_id",
        )
    )


def get_planned_writes(plan: DataFrame) -> DataFrame:
    """Return the state rows that a plan inserts, updates or deletes, each with its ``action``."""
    events = plan.where(f"action IN {WRITING_ACTIONS}").selectExpr(
        "order_id", "action", "new.*"
    )
    return to_state_rows(events, "action")


def to_state_rows(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Project events to the state table schema, setting ``updated_at`` to the current time."""
    with_state_columns = events.selectExpr(
        "*", "event_id AS last_event_id", "current_timestamp() AS updated_at"
    )
    return with_state_columns.selectExpr(*STATE.columns, *extra_columns)


def apply_changes(state: DataFrame, events: DataFrame) -> DataFrame:
    """Return the state after merging one batch of events, for callers that keep it in a DataFrame."""
    plan = _join_latest_events_to_state(state, events, "full").withColumn(
        "action", F.expr(f"if(new IS NULL, 'stale', {_MERGE_ACTION_SQL})")
    )
    state_rows = to_state_rows(
        plan.where("action NOT IN ('delete', 'ignore')").select("*", "new.*"),
        "old",
        "action",
    )
    return state_rows.selectExpr(
        *(
            f"if(action = 'stale', old.{name}, {name}) AS {name}"
            for name in STATE.columns
        )
    )


def get_latest_upserts(history: DataFrame) -> DataFrame:
    """Return each order's latest create or update as a state row, without further validation."""
    return to_state_rows(get_latest_events(history.where(f"op IN {(CREATE, UPDATE)}")))


def build_change_feed(state: DataFrame, events: DataFrame) -> DataFrame:
    """Return the planned merge action for each order in ``events``, with before and after values."""
    tracked_columns = ("status", "amount", "event_time")
    new_value_template = "CASE WHEN action IN ('insert', 'update') THEN new.{0} WHEN action = 'stale' THEN old.{0} END"
    return plan_merge(state, events).selectExpr(
        "order_id",
        "new.event_id",
        "action",
        *(f"old.{name} AS old_{name}" for name in tracked_columns),
        *(
            f"{new_value_template.format(name)} AS new_{name}"
            for name in tracked_columns
        ),
    )


def reconcile(state: DataFrame, history: DataFrame) -> DataFrame:
    """Find orders whose state row does not match their latest event, and classify each mismatch."""
    finding_sql = f"""CASE
        WHEN {_ROW_ABSENT_SQL} THEN if(new.op = '{DELETE}', NULL, 'missing')
        WHEN new IS NULL THEN 'not_in_history'
        WHEN new.op = '{DELETE}' THEN 'deleted'
        WHEN old.event_time IS NULL AND new.event_time IS NOT NULL THEN 'frozen'
        WHEN old.event_time < new.event_time THEN 'stale'
        WHEN NOT {_SAME_VALUES_SQL} THEN 'differs'
    END"""
    findings = _join_latest_events_to_state(state, history, "full").selectExpr(
        "order_id",
        f"{finding_sql} AS finding",
        "old.last_event_id AS state_event_id",
        "old.event_time AS state_event_time",
        "new.event_id AS history_event_id",
        "new.event_time AS history_event_time",
    )
    return findings.where("finding IS NOT NULL")


def _join_latest_events_to_state(
    state: DataFrame, events: DataFrame, how: str
) -> DataFrame:
    """Join each order's latest valid event, ``new``, to its state row, ``old``."""
    latest_events = (
        filter_valid_events(events)
        .groupBy("order_id")
        .agg(F.max(precedence_key()).alias("new"))
    )
    state_rows = state.selectExpr("order_id", "struct(*) AS old")
    return latest_events.join(state_rows, "order_id", how)
