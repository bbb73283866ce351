"""User document jobs: store, read back and query the shop's user documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagbrew.session import job_dir
from tagbrew.sources import documents as docs
from tagbrew.sources.tables import ShopTables

#: The example query: a name match OR an age from 20 to 30.
NAME_QUERY = "Bao Lu"
AGE_RANGE = (20, 30)


def user_doc_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the user documents in their collection (merging by doc_id)."""
    collection = job_dir(spark, "user_doc", tables_dir)
    return docs.store_documents(spark, ShopTables(spark, tables_dir).user_doc, collection)


def user_doc_read_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user document bound to id, name, age and whether it is valid JSON."""
    return docs.read_documents(ShopTables(spark, tables_dir).user_doc)


def user_doc_bool_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User documents whose name shares a token with the name query OR whose age is 20 to 30."""
    low, high = AGE_RANGE
    return docs.query_documents(ShopTables(spark, tables_dir).user_doc, NAME_QUERY, low, high)
