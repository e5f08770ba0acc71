"""Helpers for operators that are written in SQL functions alone."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row. Named inside a lambda, it would be evaluated once per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
