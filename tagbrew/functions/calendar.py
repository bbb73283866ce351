"""Calendar helpers over table columns: periods relative to a day, calendar weeks,
standard calendar columns and month ranges.

Bounds relative to ``as_of`` are computed once on the driver and compared against the
raw timestamp column, so the filters reach the Parquet scan as pushed predicates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagbrew.functions.timeutil import date_lit, shift, to_date, to_datetime, ts_lit


def relative_period(
    df: DataFrame,
    time_col: str,
    as_of,
    start: int,
    end: int | None = 0,
    unit: str = "day",
) -> DataFrame:
    """Rows with ``time_col`` in [as_of + start units, as_of + end units).

    Units are second, minute, hour, day, week, month or year; month and year steps
    clamp to the last day of the month. ``end=None`` leaves the period open-ended.
    """
    base = to_datetime(as_of)
    cond = F.col(time_col) >= ts_lit(shift(base, start, unit))
    if end is not None:
        cond = cond & (F.col(time_col) < ts_lit(shift(base, end, unit)))
    return df.where(cond)


def week_start(day: dt.date) -> dt.date:
    """The Monday of ``day``'s Monday-to-Sunday week."""
    return day - dt.timedelta(days=day.weekday())


def calendar_week(df: DataFrame, time_col: str, as_of, offset: int = 0) -> DataFrame:
    """Rows in the Monday-to-Sunday week ``offset`` weeks from as_of's week, with
    ``week_start`` and ``week_end`` columns."""
    first = week_start(to_date(as_of)) + dt.timedelta(weeks=offset)
    last = first + dt.timedelta(days=6)
    lo = to_datetime(first)
    hi = to_datetime(first + dt.timedelta(days=7))
    return df.where((F.col(time_col) >= ts_lit(lo)) & (F.col(time_col) < ts_lit(hi))).select(
        *df.columns, date_lit(first).alias("week_start"), date_lit(last).alias("week_end")
    )


def with_calendar(df: DataFrame, time_col: str, render: str = "yyyy-MM-dd") -> DataFrame:
    """Adds day, day_text, day_of_month, days_in_month and month_start (NULL for NULL times)."""
    day = F.to_date(time_col)
    return df.select(
        *df.columns,
        day.alias("day"),
        F.date_format(day, render).alias("day_text"),
        F.dayofmonth(day).alias("day_of_month"),
        F.dayofmonth(F.last_day(day)).alias("days_in_month"),
        F.trunc(day, "month").alias("month_start"),
    )


def parse_times(df: DataFrame, col: str, fmt: str | None = None) -> DataFrame:
    """Replace a text column by a zone-less timestamp; blank or unparsable text gives NULL."""
    text = F.trim(F.col(col))
    parsed = F.try_to_timestamp(text, F.lit(fmt)) if fmt else F.try_to_timestamp(text)
    return df.withColumn(col, F.when(text != "", parsed.cast("timestamp_ntz")))


def expand_months(df: DataFrame, start_col: str, end_col: str, out_col: str = "month") -> DataFrame:
    """One row per ``yyyy-MM`` month from the month of ``start_col`` to that of ``end_col``,
    both included; no rows when the start month is after the end month."""
    first = F.trunc(F.col(start_col), "month")
    last = F.trunc(F.col(end_col), "month")
    months = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    others = [c for c in df.columns if c not in (start_col, end_col)]
    return df.select(*others, F.explode(months).alias("_m")).select(
        *others, F.date_format("_m", "yyyy-MM").alias(out_col)
    )
