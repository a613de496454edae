"""Session settings and scratch locations shared by every job."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Instants are interpreted and bucketed in UTC;
# adaptive execution re-plans joins and coalesces shuffle partitions from
# runtime sizes, and splits skewed join partitions.
_RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Settings for writing tables.  Tasks of this size fit in memory and keep all cores busy.
# A task keeps the files of several partition folders open at once, instead of sorting its
# rows by folder first, which spills large tables to disk.
_WRITE_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.maxConcurrentOutputFileWriters": "64",
}


def _apply(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    for key, value in settings.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    return _apply(spark, _RUNTIME_CONF)


def prepare_writes(spark: SparkSession) -> SparkSession:
    """Like :func:`prepare`, for jobs that write whole tables."""
    return _apply(prepare(spark), _WRITE_CONF)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Clusters must set this to shared storage.  Only in a local session, as in
    tests, is a fresh local folder chosen and set when it is unset.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured and not re.match(r"local($|\[)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="strata-")
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_root(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
