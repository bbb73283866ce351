"""Published tables as plain Parquet folders: appended rows with a version, the newest row counts.

A table is a folder of rows, ``target/table=<time>/version=<time>/part-*.parquet``, that Spark reads
with its own partition discovery. Publishing starts a new folder, later writes append a version
to it, and nothing is ever changed or deleted: a changed row is appended again, a removed key with
``_delete`` set. A version counts once Spark has put its ``_SUCCESS`` marker there, so readers see
a write whole or not at all. Retention is left to the owner of the storage.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

#: True on the rows of removed keys.
DELETED = "_delete"


def _fs(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """The folders in ``path`` whose names start with ``prefix``, oldest first."""
    fs, hpath = _fs(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return [f"{path.rstrip('/')}/{name}" for name in sorted(names) if name.startswith(prefix)]


def current_versions(spark: SparkSession, target: str) -> list[str]:
    """The complete versions of the table as published last, oldest first; empty if there is none."""
    for table in reversed(_folders(spark, target, "table=")):
        if versions := [v for v in _folders(spark, table, "version=") if path_exists(spark, f"{v}/_SUCCESS")]:
            return versions
    return []


def _write(df: DataFrame, table: str) -> str:
    version = f"{table}/version={time.time_ns()}"
    df.write.mode("errorifexists").parquet(version)
    return version


def read_published(spark: SparkSession, target: str, key: str | None = None) -> DataFrame:
    """The published table as of now: with ``key`` the newest row of each key, else every row stored."""
    versions = current_versions(spark, target)
    if not versions:
        raise FileNotFoundError(f"nothing is published under {target}")
    rows = spark.read.option("basePath", versions[0].rsplit("/", 1)[0]).parquet(*versions)
    columns = [c for c in rows.columns if c not in (DELETED, "version")]
    if key and len(versions) > 1:
        newest = F.max_by(F.struct(*columns, DELETED), "version").alias("row")
        rows = rows.groupBy(F.col(key).alias("_key")).agg(newest).select("row.*")
    return rows.where(~F.col(DELETED)).select(columns)


def publish(df: DataFrame, target: str, key: str, mode: str = "overwrite") -> dict:
    """Write ``df`` to ``target``; rows with a NULL key are left out.

    ``mode="overwrite"`` (the default) replaces the table as one unit. ``mode="append"`` adds
    the rows (creating the table if it has none); the same rows appended twice are stored
    twice. Returns ``{"total", "written", "failed", "version"}``: ``written`` is what the new
    files hold, ``failed`` is counted by the tasks that write.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    spark = df.sparkSession
    versions = current_versions(spark, target) if mode == "append" else []
    table = versions[0].rsplit("/", 1)[0] if versions else f"{target.rstrip('/')}/table={time.time_ns()}"
    observation = Observation("publish")
    rows = df.hint("rebalance").observe(observation, F.count_if(F.col(key).isNull()).alias("failed"))
    version = _write(rows.where(F.col(key).isNotNull()).withColumn(DELETED, F.lit(False)), table)
    written = spark.read.schema(df.schema).parquet(version).count()
    failed = int(observation.get.get("failed") or 0)  # nothing is observed where nothing was read
    return {"total": written + failed, "written": written, "failed": failed, "version": version}


def merge_by_key(spark: SparkSession, changes: DataFrame, target: str, key: str) -> str | None:
    """Append changed rows to the published table, to be read by ``key``; returns their folder, if any.

    ``changes`` holds every key to change once: new or changed rows with a boolean column
    ``_delete`` set to false, and keys to remove with ``_delete`` true. Only these rows are
    written. A merge that stops half-way changes nothing; running it again completes it.
    """
    versions = current_versions(spark, target)
    if not versions:
        raise FileNotFoundError(f"nothing is published under {target}")
    if changes.isEmpty():
        return None
    return _write(changes.where(F.col(key).isNotNull()).hint("rebalance"), versions[0].rsplit("/", 1)[0])


def upsert(spark: SparkSession, rows: DataFrame, target: str, key: str) -> None:
    """Store ``rows`` in ``target`` by ``key``: create the table, or merge into it."""
    if current_versions(spark, target):
        merge_by_key(spark, rows.withColumn(DELETED, F.lit(False)), target, key)
    else:
        publish(rows, target, key)


def write_lines(lines: DataFrame, path: str, column: str = "line", line_sep: str = "\r\n") -> None:
    """Write one text line per row, UTF-8, each ended by ``line_sep``, no header.

    Rows keep the DataFrame's order: part files are numbered in partition order, and
    each partition is written in its own order. ``path`` must not exist yet; nothing
    is ever replaced.
    """
    lines.select(F.col(column).cast("string")).write.mode("errorifexists").option(
        "lineSep", line_sep
    ).text(path)
