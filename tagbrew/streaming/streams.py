"""Structured Streaming jobs: event ingest and counters kept current as rows arrive.

Every stream reads files as they land in a folder, checkpoints its progress (and any
state) in a folder shared by the cluster, and writes in a way that a replayed
micro-batch cannot double:

* de-duplicating streams (``dropDuplicates`` on the id, state in RocksDB) write
  through the file sink, whose commit log makes each batch's files visible once;
* counters aggregate each micro-batch on its own (``foreachBatch``) and overwrite that
  batch's partition of the counter table (``batch_id=<n>``), so a batch replayed after
  a failure replaces its earlier partial write. Readers add the per-batch partial
  counts up, which is a small aggregation over pre-aggregated rows.

Late rows need no watermark here: counters are keyed by the row's own day, and the
de-duplication must hold for ids however late they come, so its state keeps every id
seen (spread over the state partitions by id hash, on disk in RocksDB).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tagbrew.operators.dashboard import UPPER_STAGES
from tagbrew.sources.search_log import search_terms
from tagbrew.sources.store import path_exists

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    pattern: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the rows of files landing in ``folder`` (optionally only names matching
    ``pattern``), in file order, with a declared schema."""
    reader = spark.readStream.format(fmt).schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def _start(
    spark: SparkSession,
    start: Callable[[], StreamingQuery],
    stateful: bool,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query; a stateful one gets RocksDB state in ``state_partitions`` partitions.

    Both settings are recorded in the checkpoint when the query first starts and kept
    on every restart. By default a stateful stream has one state partition per core of
    the cluster (``defaultParallelism``), so state spreads over every executor without
    a store per partition of a much larger default.
    """
    if not stateful:
        return start()
    partitions = state_partitions or max(1, spark.sparkContext.defaultParallelism)
    previous = {k: spark.conf.get(k) for k in (_PROVIDER_KEY, _PARTITIONS_KEY)}
    spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)
    spark.conf.set(_PARTITIONS_KEY, str(partitions))
    try:
        return start()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def run_until_caught_up(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish; raise its error if it failed."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream {query.name} did not catch up in {timeout_s}s")
    error = query.exception()
    if error is not None:
        raise error


def _trigger(writer, continuous: bool):
    return writer.trigger(processingTime="1 minute") if continuous else writer.trigger(availableNow=True)


def ingest_unique(
    stream: DataFrame, key: str, table: str, checkpoint: str, continuous: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each row of ``stream`` to ``table`` once per ``key``, across restarts."""
    deduped = stream.dropDuplicates([key])
    writer = (
        deduped.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
    )
    return _start(stream.sparkSession, lambda: _trigger(writer, continuous).start(), True, state_partitions)


def stage_member_stream(
    events: DataFrame, table: str, checkpoint: str, stages=UPPER_STAGES, continuous: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the distinct (stage, member_id) pairs of the upper funnel in ``table``."""
    pairs = (
        events.where(F.col("stage").isin(list(stages)) & F.col("member_id").isNotNull())
        .select("stage", "member_id")
        .dropDuplicates(["stage", "member_id"])
    )
    writer = (
        pairs.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
    )
    return _start(events.sparkSession, lambda: _trigger(writer, continuous).start(), True, state_partitions)


def partial_counts_stream(
    stream: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    table: str,
    checkpoint: str,
    continuous: bool = False,
    stateful: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Write ``aggregate(batch)`` of every micro-batch to ``table``'s ``batch_id=<n>`` partition.

    The partition is overwritten, so a batch replayed after a failure replaces, never
    adds to, what it wrote before. ``stateful`` marks a stream that carries state
    (such as a de-duplication) so it gets the RocksDB state store.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            aggregate(batch)
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table)
        )

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(stream.sparkSession, lambda: _trigger(writer, continuous).start(), stateful, state_partitions)


def read_partials(spark: SparkSession, table: str, schema: T.StructType | None) -> DataFrame:
    """The per-batch partial rows written by :func:`partial_counts_stream` (none yet: empty)."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table)


def read_sink(spark: SparkSession, table: str, schema: T.StructType | str) -> DataFrame:
    """Rows committed so far by a file-sink stream (its commit log decides what is visible)."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)


# --- the shop's streams -------------------------------------------------------------


def term_batch_counts(lines: DataFrame) -> DataFrame:
    return search_terms(lines).groupBy("term").agg(F.count(F.lit(1)).alias("searches"))


def term_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("term").agg(F.sum("searches").cast("long").alias("searches"))


def order_batch_totals(orders: DataFrame) -> DataFrame:
    return orders.groupBy(F.to_date("create_time").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("origin_price").alias("gmv")
    )


def order_day_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("day").agg(
        F.sum("orders").cast("long").alias("orders"),
        F.sum("gmv").cast(T.DecimalType(28, 2)).alias("gmv"),
    )


def registration_batch_counts(members: DataFrame) -> DataFrame:
    return (
        members.where(F.col("create_time").isNotNull())
        .groupBy(F.to_date("create_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("reg_count"))
    )


def registration_day_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("day").agg(F.sum("reg_count").cast("long").alias("reg_count"))


def upper_funnel(pairs: DataFrame, stages=UPPER_STAGES) -> DataFrame:
    """Members per upper-funnel stage from distinct (stage, member_id) pairs; all stages present."""
    counts = pairs.agg(*[F.count_if(F.col("stage") == s).cast("long").alias(s) for s in stages])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).alias("members")) for s in stages
    ])))
