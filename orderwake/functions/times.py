"""UTC timestamp arithmetic that is independent of the session time zone.

Arguments are column names or SQL expressions. All results round down, including before 1970.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(\.\d+)?"
_ZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def utc_day(ts: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({ts}) / 86400)))")


def utc_hour_of_day(ts: str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.expr(f"int(pmod(unix_seconds({ts}), 86400) div 3600)")


def floor_time(ts: str, interval: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned ``interval``."""
    return F.expr(
        f"timestamp_micros(unix_micros({ts}) - pmod(unix_micros({ts}), {to_micros(interval)}))"
    )


def shift_time(ts: str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration, regardless of daylight saving time."""
    return F.expr(f"timestamp_micros(unix_micros({ts}) + {to_micros(duration)})")


def micros_between(start: str, end: str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.expr(f"unix_micros({end}) - unix_micros({start})")


def whole_units_between(start: str, end: str, unit: timedelta) -> Column:
    """Return the time elapsed from ``start`` to ``end`` in whole units."""
    elapsed_micros = f"(unix_micros({end}) - unix_micros({start}))"
    return F.expr(
        f"({elapsed_micros} - pmod({elapsed_micros}, {to_micros(unit)})) div {to_micros(unit)}"
    )


def parse_event_time(text: str) -> Column:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no time zone; null for invalid input.

    Spark's cast is more lenient (it parses ``2025`` as a year), so the format is validated first.
    """
    # Parsing a time zone is slow, and unnecessary if the session is already in UTC.
    utc_suffix = "if(current_timezone() IN ('UTC', 'Etc/UTC'), '', 'Z')"
    return F.expr(rf"""try_cast(CASE
            WHEN {text} RLIKE r'^{_DATE_PATTERN}{_TIME_PATTERN}\z' THEN concat({text}, {utc_suffix})
            WHEN {text} RLIKE r'^{_DATE_PATTERN}{_TIME_PATTERN}{_ZONE_PATTERN}\z' THEN {text}
            WHEN {text} RLIKE r'^{_DATE_PATTERN}\z' THEN concat({text}, 'T00:00:00Z')
        END AS timestamp)""")
