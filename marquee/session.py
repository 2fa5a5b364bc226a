"""Session helpers.

Analyses never change session settings; these helpers are for scripts and tests
that start their own local session, and for jobs that need a durable working
folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings a local session for this library uses. On a cluster the same keys are
# sized to the data: shuffle partitions so that each holds ~128-256 MB, and
# adaptive execution on so small shuffles coalesce and skewed joins split.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "marquee") -> SparkSession:
    """A local session with the library's settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in {**LOCAL_SETTINGS, "spark.sql.shuffle.partitions": str(shuffle_partitions)}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep stream progress, landed tables and lineage cuts under it, so they
    survive the loss of an executor. It must be set by whoever runs the job.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def output_folder(spark: SparkSession, name: str, source: str) -> str:
    """The folder under the checkpoint root that holds a job's output for the tables in
    ``source``: the same on every run, so that a rerun replaces what an earlier one wrote."""
    return f"{checkpoint_root(spark)}/{name}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"
