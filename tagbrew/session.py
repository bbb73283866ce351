"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

#: Session settings the jobs are written for. AQE re-plans joins from runtime sizes
#: (turning small sides into broadcasts, splitting skewed partitions and coalescing
#: small ones). The jobs do not depend on the session zone (all times are zone-less);
#: UTC only makes displayed times read as stored.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Scan splits and post-shuffle partitions of about 256 MB keep tasks few but small
    # enough to aggregate in memory; AQE merges smaller ones and splits skewed ones.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tagbrew", **conf: str) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Published tables, stream checkpoints and lineage checkpoints live below it. The
    setting belongs to the cluster; jobs never fall back to a machine-local folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for ``job`` under the shared folder, keyed by its inputs.

    Keying by the input paths keeps runs over different table folders apart while a
    rerun over the same folder finds (and replaces or resumes) its earlier output.
    """
    from tagbrew import __version__

    digest = hashlib.sha1("\n".join((__version__, *inputs)).encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/tagbrew/{job}/{digest}"
