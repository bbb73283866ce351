"""Calendar jobs over orders: a period relative to today, a calendar week, and
standard calendar columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagbrew.functions import calendar as C
from tagbrew.plans import AS_OF
from tagbrew.sources.tables import ShopTables


def orders_relative_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of the month before today: [as_of - 1 month, as_of)."""
    return C.relative_period(ShopTables(spark, tables_dir).order, "create_time", AS_OF, -1, 0, unit="month")


def orders_calendar_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of the Monday-to-Sunday week before today's week."""
    orders = ShopTables(spark, tables_dir).order.select("order_id", "create_time")
    return C.calendar_week(orders, "create_time", AS_OF, offset=-1)


def order_calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its day, day text, day of month, days in month and month start."""
    orders = ShopTables(spark, tables_dir).order.select("order_id", "create_time")
    return C.with_calendar(orders, "create_time")
