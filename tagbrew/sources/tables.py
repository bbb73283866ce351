"""Declared schemas of the shop's warehouse tables and the reader that enforces them.

Each table is one Parquet dataset (a file or a folder of files) or a catalog table.
Reading selects the declared columns only, so the scan's ReadSchema carries just what
the job needs, and a missing or retyped column fails the job before any work is done.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()

#: Column names and types of every shop table, in their stored order.
SHOP_SCHEMAS: dict[str, T.StructType] = {
    "shop_member": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("phone", T.StringType()),
        T.StructField("sex", T.IntegerType()),
        T.StructField("member_channel", T.IntegerType()),
        T.StructField("mp_open_id", T.StringType()),
        T.StructField("address_default_id", T.LongType()),
        T.StructField("create_time", TS),
    ]),
    "shop_order": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("order_status", T.IntegerType()),
        T.StructField("origin_price", MONEY),
        T.StructField("pay_price", MONEY),
        T.StructField("create_time", TS),
    ]),
    "order_commodity": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("commodity_id", T.LongType()),
    ]),
    "coupon": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("coupon_price", MONEY),
    ]),
    "coupon_member": T.StructType([
        T.StructField("member_id", T.LongType()),
        T.StructField("coupon_id", T.LongType()),
        T.StructField("coupon_channel", T.IntegerType()),
        T.StructField("create_time", TS),
    ]),
    "order_coupon": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("coupon_id", T.LongType()),
        T.StructField("grant_time", TS),
    ]),
    "delivery": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("pick_time", TS),
        T.StructField("arrive_time", TS),
    ]),
    "feedback": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("feedback_type", T.IntegerType()),
    ]),
    "feedback_time": T.StructType([
        T.StructField("feedback_id", T.LongType()),
        T.StructField("create_time", TS),
    ]),
    "behavior": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("stage", T.StringType()),
        T.StructField("ts", TS),
    ]),
    "search_log": T.StructType([T.StructField("value", T.StringType())]),
    "user_doc": T.StructType([
        T.StructField("doc_id", T.StringType()),
        T.StructField("source", T.StringType()),
    ]),
}

#: Columns that identify a row; a row with NULL in any of them cannot be used.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_member": ("id",),
    "shop_order": ("order_id", "member_id"),
    "order_commodity": ("order_id",),
    "coupon": ("id",),
    "coupon_member": ("member_id",),
    "delivery": ("member_id",),
    "feedback": ("id", "member_id"),
    "behavior": ("event_id", "member_id"),
}

#: The import writes a missing string as this text.
NULL_TEXT = "null"


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns in declared order, failing on a missing or retyped one."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"{table}: column {field.name} is missing")
        if actual[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{table}: column {field.name} is {actual[field.name].simpleString()},"
                f" declared {field.dataType.simpleString()}"
            )
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_table(
    spark: SparkSession,
    source: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Scan a warehouse table by catalog name (``db.table``) or by path.

    A path is anything with a slash, a scheme or a file suffix; anything else is looked
    up in the catalog. ``fmt`` and ``options`` pass through to the reader, so another
    connector can stand in for Parquet.

    With a ``schema``, the result has its columns in its order. The stored schema is
    compared first: a missing or retyped column fails (:func:`conform`) instead of
    being read as NULL.
    """
    is_path = "/" in source or "://" in source or source.endswith(
        (".parquet", ".orc", ".json", ".csv", ".txt")
    )
    if not is_path:
        df = spark.table(source)
        return conform(df, schema, source) if schema is not None else df
    df = spark.read.format(fmt).options(**(options or {})).load(source)
    return conform(df, schema, source) if schema is not None else df


def shop_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read shop table ``name`` from ``tables_dir`` with its declared schema."""
    return read_table(spark, table_path(tables_dir, name), SHOP_SCHEMAS[name])


class ShopTables:
    """Lazy access to the shop tables of one folder: ``tables.member`` and so on."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getitem__(self, name: str) -> DataFrame:
        return shop_table(self.spark, self.tables_dir, name)

    @property
    def member(self) -> DataFrame:
        return self["shop_member"]

    @property
    def order(self) -> DataFrame:
        return self["shop_order"]

    @property
    def order_item(self) -> DataFrame:
        return self["order_commodity"]

    @property
    def coupon(self) -> DataFrame:
        return self["coupon"]

    @property
    def coupon_grant(self) -> DataFrame:
        return self["coupon_member"]

    @property
    def delivery(self) -> DataFrame:
        return self["delivery"]

    @property
    def feedback(self) -> DataFrame:
        return self["feedback"]

    @property
    def behavior(self) -> DataFrame:
        return self["behavior"]

    @property
    def search_log(self) -> DataFrame:
        return self["search_log"]

    @property
    def user_doc(self) -> DataFrame:
        return self["user_doc"]


def missing_text(col: Column | str, sentinel: str = NULL_TEXT) -> Column:
    """True where a string is NULL or exactly the import's missing marker."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit(sentinel))


def normalize_nulls(df: DataFrame, columns: Iterable[str], sentinel: str = NULL_TEXT) -> DataFrame:
    """Turn the import's missing marker (the exact text ``null``) into SQL NULL."""
    cols = set(columns)
    return df.select(*[
        F.nullif(F.col(c), F.lit(sentinel)).alias(c) if c in cols else F.col(c)
        for c in df.columns
    ])
