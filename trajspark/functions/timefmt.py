"""Compact time text (yyyyMMddHHmmss) to seconds relative to a base instant.

The text is put into ISO form and read as a timestamp without a time zone, which
checks the calendar too: the result does not depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start of the data month; relative seconds count from here.
DEFAULT_BASE = "2025-03-01 00:00:00"


def _c(v) -> Column:
    return v if isinstance(v, Column) else F.col(v)


def compact_time(text) -> Column:
    """The time that exactly 14 digits give; null when they form no real calendar time."""
    s = _c(text)
    part = lambda start, length: F.substring(s, start, length)
    date = F.concat_ws("-", part(1, 4), part(5, 2), part(7, 2))
    iso = F.concat_ws(" ", date, F.concat_ws(":", part(9, 2), part(11, 2), part(13, 2)))
    return F.when(s.rlike(r"^[0-9]{14}\z"), iso.try_cast("timestamp_ntz"))


def seconds_since(time, base: str = DEFAULT_BASE) -> Column:
    """Seconds from ``base`` to a time without a time zone."""
    b = _dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
    time = _c(time)
    days = F.date_diff(time.cast("date"), F.lit(b.date())).cast("bigint")
    return days * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time) - F.lit(b.hour * 3600 + b.minute * 60 + b.second)


def compact_time_valid(text) -> Column:
    """True when ``text`` is exactly 14 digits forming a real calendar time."""
    return compact_time(text).isNotNull()


def relative_seconds(text, base: str = DEFAULT_BASE) -> Column:
    """Seconds from ``base`` to the compact time ``text``; null when invalid."""
    return seconds_since(compact_time(text), base)
