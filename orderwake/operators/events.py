"""Event filters and latest-event selection shared by the other operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwake.functions.events import (
    REQUIRED_FIELDS,
    is_delete,
    is_valid,
    precedence_key,
)


def filter_valid_events(
    events: DataFrame, required_fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Return events whose required fields are all non-null."""
    return events.where(is_valid(required_fields))


def filter_invalid_events(
    events: DataFrame, required_fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Return events with a null required field, the exact complement of ``filter_valid_events``."""
    return events.where(~is_valid(required_fields))


def filter_timestamped_events(events: DataFrame) -> DataFrame:
    """Return valid events with a non-null ``event_time``."""
    return filter_valid_events(events).where("event_time IS NOT NULL")


def filter_timestamped_upserts(events: DataFrame) -> DataFrame:
    """Return valid, timestamped events, excluding deletes."""
    return filter_timestamped_events(events).where(~is_delete())


def get_latest_events(
    events: DataFrame,
    per: Sequence[str | Column] = ("order_id",),
    totals: Sequence[Column] = (),
) -> DataFrame:
    """Return all fields of the latest event in each group, plus any aggregates given in ``totals``.

    Uses an aggregation instead of a ranking window to get map-side partial aggregation,
    so a hot key shuffles only one row per task.
    """
    latest = events.groupBy(*per).agg(F.max(precedence_key()).alias("_latest"), *totals)
    return latest.selectExpr("* EXCEPT (_latest)", "_latest.*")
