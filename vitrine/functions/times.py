"""Parse the app's ``event_time`` text into a UTC instant.

Accepted shapes: ``YYYY-MM-DD HH:MM:SS[.fraction]`` (UTC), ISO 8601 with ``T``
and ``Z``, and either separator with a ``+HH:MM``/``-HH:MM`` offset, which is
converted to UTC. Anything else (empty text, ``N/A``, impossible dates, null)
gives null. Text without a zone gets an explicit ``Z`` so the result does not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a readable event time: date, 'T' or space, time, optional fraction, optional zone.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """UTC timestamp of an event_time text, or null when it does not parse."""
    c = _col(text)
    zoned = F.when(c.rlike(_HAS_ZONE), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(EVENT_TIME_PATTERN), zoned.try_cast("timestamp"))


def epoch_second(ts) -> Column:
    """Whole seconds since 1970-01-01 UTC, rounded down."""
    return F.unix_seconds(_col(ts))


def micros_between(later, earlier) -> Column:
    """Microseconds from ``earlier`` to ``later`` as a long."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))


def seconds_between(later, earlier) -> Column:
    """Exact difference in seconds (microseconds / 1,000,000) as a double."""
    return micros_between(later, earlier) / F.lit(1_000_000)


def utc_date(ts) -> Column:
    return F.to_date(_col(ts))


# DuckDB form of ``parse_event_time``, for reference SQL over the source tables. It yields the UTC
# wall-clock time, so dates and truncations in the SQL do not depend on the connection's time zone.
EVENT_TS_SQL = (
    "CASE WHEN regexp_matches(event_time, "
    "'^\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?$') "
    "THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(event_time, '(Z|[+-]\\d{2}:\\d{2})$') "
    "THEN event_time ELSE event_time || 'Z' END AS TIMESTAMPTZ)) END"
)
