"""The in-app search log: raw tab-separated lines turned into typed fields.

A line is ``HH:mm:ss <TAB> user id <TAB> [query] <TAB> rank click <TAB> url``. Fields
are counted from zero: field 1 is the user id, field 2 the query exactly as written
(brackets included), field 3 the result's rank and the click order separated by a
space. Parsing uses only ``split`` and ``get``, so a short or malformed line yields
NULL fields and never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parsed columns, in order.
PARSED_COLUMNS = ("value", "term", "rank_text", "click_text", "rank", "click")


def read_search_log(spark: SparkSession, source: str, fmt: str | None = None) -> DataFrame:
    """Read log lines into a single ``value`` column.

    ``fmt="text"`` reads plain text, one line per row; ``fmt="parquet"`` reads a stored
    table with a ``value`` column. By default a ``.parquet`` path is Parquet and any
    other path is text.
    """
    fmt = fmt or ("parquet" if source.rstrip("/").endswith(".parquet") else "text")
    if fmt == "text":
        return spark.read.text(source)
    return spark.read.format(fmt).load(source).select(F.col("value").cast("string"))


def _fields(value: Column) -> Column:
    return F.split(value, "\t", -1)


def _digits_to_int(text: Column) -> Column:
    # All ASCII digits, read base 10 ('03' is 3); too large for INT gives NULL.
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))


def parse_search_log(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per line: value, term, rank_text, click_text, rank, click."""
    fields = _fields(F.col(value_col))
    rank_click = F.split(F.get(fields, 3), " ", 2)
    parsed = lines.select(
        F.col(value_col).alias("value"),
        F.get(fields, 2).alias("term"),
        F.get(rank_click, 0).alias("rank_text"),
        F.get(rank_click, 1).alias("click_text"),
    )
    return parsed.select(
        "value", "term", "rank_text", "click_text",
        _digits_to_int(F.col("rank_text")).alias("rank"),
        _digits_to_int(F.col("click_text")).alias("click"),
    )


def search_terms(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Just the query field of each line that has one (a ``term`` column)."""
    term = F.get(_fields(F.col(value_col)), 2)
    return lines.select(term.alias("term")).where(F.col("term").isNotNull())


def search_users(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``user_id`` (field 1, as written) and ``term`` of each line with at least two fields."""
    fields = _fields(F.col(value_col))
    return lines.select(F.get(fields, 1).alias("user_id"), F.get(fields, 2).alias("term")).where(
        F.col("user_id").isNotNull()
    )


def timed_searches(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``user_id``, ``second`` of the day and ``term`` of each line that has all three; repeated lines count once."""
    fields = _fields(F.col(value_col))
    time = F.get(fields, 0)
    valid = time.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    hours, minutes, seconds = (F.substring(time, start, 2).try_cast("int") for start in (1, 4, 7))
    return lines.select(
        F.get(fields, 1).alias("user_id"), F.when(valid, hours * 3600 + minutes * 60 + seconds).alias("second"),
        F.get(fields, 2).alias("term"),
    ).where(F.col("second").isNotNull() & F.col("term").isNotNull()).distinct()
