"""Session settings the warehouse relies on, and where it keeps work files."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every warehouse job needs: times render in UTC so that explicit
# zone conversions are the only ones applied, and adaptive execution re-plans
# joins and splits skewed shuffle partitions at run time.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_SETTINGS` to a session and return it."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named by ``spark.checkpoint.dir``.

    When the setting is missing on a local session (tests, a laptop) a fresh
    temporary folder is created and recorded in the session; on a cluster a
    missing setting is an error, because machine-local folders are not
    visible to every executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="storefront-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder inside :func:`shared_dir` for one run's outputs."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")
