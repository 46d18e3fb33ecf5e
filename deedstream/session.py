"""Session settings and the shared storage folder that jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: parsing is zone-independent, but a UTC session keeps
# any timestamp shown to users in UTC; dynamic overwrite lets a write replace only
# the month partitions it carries; the Python data source needs filter pushdown on.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.python.filterPushdown.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs need to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Tables written by jobs, staging copies and stream checkpoints live below it, so
    that they survive the loss of any executor. There is deliberately no local
    fallback: a cluster must name a shared folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(or call SparkContext.setCheckpointDir) before running jobs"
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/deedstream/{name}-{uuid.uuid4().hex[:12]}"
