"""Column expressions on raw messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTINEL_FIELD = "_end"


def sentinel_hash() -> Column:
    """Return the payload hash for use as a sentinel, since a message is very unlikely to contain its own hash."""
    return F.xxhash64("msg_value")


def wrap_with_sentinel() -> Column:
    """Build a JSON array of ``msg_value`` and an object with its ``sentinel_hash``; null for invalid UTF-8.

    Spark's JSON parsers ignore trailing content, and ``from_json`` cannot distinguish ``{}`` from malformed input.
    The payload is a single complete JSON value if and only if the sentinel is parsed as the second element.
    """
    text = F.try_validate_utf8(F.col("msg_value").cast("string"))
    return F.concat(
        F.lit("["),
        text,
        F.lit(f',{{"{SENTINEL_FIELD}":'),
        sentinel_hash().cast("string"),
        F.lit("}]"),
    )
