"""Data-quality jobs: schema enforcement and quarantine of rows without keys."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tagbrew.session import job_dir
from tagbrew.sources.validate import validate_tables


def raw_table_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the eight warehouse tables into a fresh run folder; report counts."""
    out = f"{job_dir(spark, 'raw_table_validate', tables_dir)}/{uuid.uuid4().hex[:12]}"
    return validate_tables(spark, tables_dir, out)
