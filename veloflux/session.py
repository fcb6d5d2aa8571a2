"""Session settings every job relies on, and the shared working folder.

All times in this package are UTC instants. Hour buckets, day bounds and the
rendering of timestamps depend on the session time zone, so every job pins it.
JSON parsing must keep a record whose single field has the wrong type (a bike
count sent as text must not erase the whole city), which is what
``spark.sql.json.enablePartialResults`` does.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings the operators depend on for correct results.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.json.enablePartialResults": "true",
}

# Settings that help at scale but do not change results. They are applied only
# when the session has not set them itself. The landed messages are JSON that
# Parquet compresses about 24:1, and Spark sizes input splits by compressed
# bytes, at most spark.sql.files.maxPartitionBytes (128 MB, about 3 GB of JSON
# parsed as a stream) and at least the open cost of a file. A small open cost
# lets a small input split across every core, while large inputs keep full
# splits, so a 100 TB scan stays near a million tasks rather than ten times that.
DEFAULT_CONF = {
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators need; returns the same session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "veloflux", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the package's settings.

    Cluster deployments pass their own master and resources through
    ``spark-submit``; ``master`` is only for local runs.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share for checkpoints and intermediate tables.

    It is ``spark.checkpoint.dir`` when the session sets it. A local session
    without one gets a fresh temporary folder; a cluster session without one is
    an error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds a unique child folder; its parent is the shared folder.
        return os.path.dirname(current.rstrip("/"))
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    folder = tempfile.mkdtemp(prefix="veloflux-")
    sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder, for one run's tables."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
