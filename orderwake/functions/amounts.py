"""Overflow-safe monetary sums, for when intermediate values may exceed 64 bits but the result does not."""

from __future__ import annotations


def wide_decimal_sql(amount: str) -> str:
    """Return SQL widening an amount to 38 digits. Cast the final sum back to ``bigint``, which raises on overflow."""
    return f"cast({amount} AS decimal(38, 0))"
