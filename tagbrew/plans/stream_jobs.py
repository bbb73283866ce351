"""Streaming jobs over the shop's table files.

Each job streams the rows of one table's files from the table folder, runs until it has
caught up with every file present (``availableNow``), and returns the result read from
what the stream stored. The stream's checkpoint and output live in a folder keyed by the
source folder, so running a job again resumes from its checkpoint: files already
processed are not read again and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tagbrew.session import job_dir
from tagbrew.sources.tables import SHOP_SCHEMAS, table_path
from tagbrew.streaming import streams as S

#: Files per micro-batch: a backlog is caught up in bounded batches, not one huge one.
FILES_PER_BATCH = 1000


def _source(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The rows of a table, be it one file or a folder to which files are added. The path is a
    pattern that only it matches, since Spark takes no single file as the source of a stream."""
    path = f"{table_path(tables_dir, table)[:-1]}[t]"
    return S.file_stream(spark, path, SHOP_SCHEMAS[table], max_files_per_trigger=FILES_PER_BATCH)


def _paths(spark: SparkSession, job: str, tables_dir: str) -> tuple[str, str]:
    root = job_dir(spark, job, tables_dir)
    return f"{root}/table", f"{root}/checkpoint"


def behavior_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App events appended to the event table once per event id."""
    table, checkpoint = _paths(spark, "behavior_stream_ingest", tables_dir)
    query = S.ingest_unique(_source(spark, tables_dir, "behavior"), "event_id", table, checkpoint)
    S.run_until_caught_up(query)
    return S.read_sink(spark, table, SHOP_SCHEMAS["behavior"])


def behavior_funnel_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members who saw, clicked and added to cart, kept up to date from the event stream."""
    table, checkpoint = _paths(spark, "behavior_funnel_stream", tables_dir)
    query = S.stage_member_stream(_source(spark, tables_dir, "behavior"), table, checkpoint)
    S.run_until_caught_up(query)
    pairs = S.read_sink(spark, table, "stage STRING, member_id BIGINT")
    return S.upper_funnel(pairs)


_TERM_PARTIALS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("searches", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def search_term_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches per query term, counted per micro-batch and summed."""
    table, checkpoint = _paths(spark, "search_term_counts_stream", tables_dir)
    query = S.partial_counts_stream(
        _source(spark, tables_dir, "search_log"), S.term_batch_counts, table, checkpoint
    )
    S.run_until_caught_up(query)
    return S.term_totals(S.read_partials(spark, table, _TERM_PARTIALS))


_ORDER_PARTIALS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("orders", T.LongType()),
    T.StructField("gmv", T.DecimalType(28, 2)),
    T.StructField("batch_id", T.LongType()),
])


def daily_gmv_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and GMV per day; each order id counts once however often it arrives."""
    table, checkpoint = _paths(spark, "daily_gmv_stream", tables_dir)
    orders = _source(spark, tables_dir, "shop_order").dropDuplicates(["order_id"])
    query = S.partial_counts_stream(orders, S.order_batch_totals, table, checkpoint, stateful=True)
    S.run_until_caught_up(query)
    return S.order_day_totals(S.read_partials(spark, table, _ORDER_PARTIALS))


_REG_PARTIALS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("reg_count", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def registration_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-ups per day, counted per micro-batch and summed."""
    table, checkpoint = _paths(spark, "registration_counts_stream", tables_dir)
    query = S.partial_counts_stream(
        _source(spark, tables_dir, "shop_member"), S.registration_batch_counts, table, checkpoint
    )
    S.run_until_caught_up(query)
    return S.registration_day_totals(S.read_partials(spark, table, _REG_PARTIALS))
