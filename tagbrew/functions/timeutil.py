"""Time arithmetic on zone-less timestamps (TIMESTAMP_NTZ).

The shop's times are wall-clock times without a zone. ``unix_timestamp`` reads a
TIMESTAMP_NTZ as UTC whatever the session zone, and drops the fraction of a second,
so differences of these values are whole-second durations that do not shift at
daylight-saving changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a zone-less timestamp (fraction cut)."""
    return F.unix_timestamp(ts)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole seconds, each time cut to the second first."""
    return epoch_seconds(end) - epoch_seconds(start)


def to_datetime(value: dt.date | dt.datetime | str) -> dt.datetime:
    """Normalise a date, datetime or ISO text to a naive ``datetime``."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    if len(text) == 10:
        return dt.datetime.strptime(text, "%Y-%m-%d")
    return dt.datetime.fromisoformat(text)


def to_date(value: dt.date | dt.datetime | str) -> dt.date:
    """Normalise a date, datetime or ISO text to a ``date``."""
    return to_datetime(value).date()


def ts_lit(value: dt.date | dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal, so filters against the scan compare like with like.

    Written as SQL text: a Python datetime handed to ``lit`` would pass through the
    Python process's zone and the session zone, shifting the wall-clock time whenever
    the two differ.
    """
    return F.expr(f"TIMESTAMP_NTZ '{to_datetime(value).isoformat(sep=' ')}'")


def date_lit(value: dt.date | dt.datetime | str) -> Column:
    """A DATE literal."""
    return F.lit(to_date(value))


def add_months(value: dt.datetime, months: int) -> dt.datetime:
    """Calendar month step; the day clamps to the last day of the target month."""
    index = value.year * 12 + (value.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return value.replace(year=year, month=month, day=min(value.day, last_day))


def shift(value: dt.datetime, amount: int, unit: str) -> dt.datetime:
    """Move ``value`` by ``amount`` units: second, minute, hour, day, week, month, year."""
    unit = unit.lower().rstrip("s")
    if unit == "second":
        return value + dt.timedelta(seconds=amount)
    if unit == "minute":
        return value + dt.timedelta(minutes=amount)
    if unit == "hour":
        return value + dt.timedelta(hours=amount)
    if unit == "day":
        return value + dt.timedelta(days=amount)
    if unit == "week":
        return value + dt.timedelta(weeks=amount)
    if unit == "month":
        return add_months(value, amount)
    if unit == "year":
        return add_months(value, 12 * amount)
    raise ValueError(f"unknown time unit {unit!r}")
