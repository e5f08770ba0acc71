"""Validation and ordering rules for change events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operation codes and order statuses that producers are expected to use.
CREATE, UPDATE, DELETE = "c", "u", "d"
STATUSES = ("CREATED", "PAID", "SHIPPING", "DELIVERED", "CANCELLED")
OPEN_STATUSES = ("CREATED", "PAID", "SHIPPING")

# An event cannot be applied without these fields.
REQUIRED_FIELDS = ("event_id", "op", "order_id")

# Sort key for an order's events, with nulls lowest. The last four fields are only
# tiebreakers, so that results are deterministic regardless of read order.
PRECEDENCE = ("event_time", "event_id", "op", "status", "amount", "user_id")


def is_valid(required_fields: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """Return true if no required field is null. Empty strings and unknown codes are accepted."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in required_fields))


def is_delete() -> Column:
    """Return true only for the exact delete code; any other op, including ``D``, is an upsert."""
    return F.expr(f"op = '{DELETE}'")


def missing_fields() -> Column:
    """Return the comma-separated names of the required fields that are null."""
    null_checks = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in REQUIRED_FIELDS
    )
    return F.expr(f"concat_ws(',', {null_checks})")


def precedence_key() -> Column:
    """Return the event as a struct that sorts by ``PRECEDENCE``."""
    return F.expr(f"struct({', '.join(PRECEDENCE)})")


def time_if_status(status: str) -> Column:
    """Return the event time if the status matches exactly, otherwise null."""
    return F.expr(f"if(status = '{status}', event_time, NULL)")
