"""Load the warehouse tables with declared schemas and split off unusable rows.

Each table is read with :func:`~tagbrew.sources.tables.conform`, so a missing or
retyped column fails before any data moves. Rows with NULL in a required (identifying)
column are quarantined; all others, repeats included, are valid. Each table is written
once, partitioned by ``status`` (``valid`` or ``quarantined``), and the counts are
observed during that same write, so every table is scanned exactly once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagbrew.sources.tables import REQUIRED_COLUMNS, shop_table

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rows_read", T.LongType(), False),
    T.StructField("rows_valid", T.LongType(), False),
    T.StructField("rows_quarantined", T.LongType(), False),
])


def split_table(df: DataFrame, required, out_path: str, name: str = "table") -> tuple[int, int]:
    """Write ``df`` to ``out_path`` partitioned by status; return (rows read, quarantined)."""
    bad = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    observation = Observation(f"validate_{name}")
    flagged = df.withColumn("status", F.when(bad, "quarantined").otherwise("valid")).observe(
        observation,
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("status") == "quarantined").alias("quarantined"),
    )
    flagged.write.mode("errorifexists").partitionBy("status").parquet(out_path)
    metrics = observation.get
    return int(metrics.get("read", 0) or 0), int(metrics.get("quarantined", 0) or 0)


def validate_tables(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    required: dict[str, tuple[str, ...]] = REQUIRED_COLUMNS,
    parallel_tables: int = 4,
) -> DataFrame:
    """Validate every table of ``required``; write ``<out_dir>/<table>/status=...``.

    Returns one row per table: table_name, rows_read, rows_valid, rows_quarantined.
    """
    def validate(item):
        name, cols = item
        df = shop_table(spark, tables_dir, name)
        read, quarantined = split_table(df, cols, f"{out_dir.rstrip('/')}/{name}", name)
        return name, read, read - quarantined, quarantined

    # The tables are independent, so their jobs are submitted together and share the
    # cluster instead of running one after another.
    with ThreadPoolExecutor(max_workers=parallel_tables) as pool:
        report = list(pool.map(validate, required.items()))
    return spark.createDataFrame(report, REPORT_SCHEMA)
