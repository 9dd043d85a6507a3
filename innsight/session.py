"""Session construction and the shared working folder.

Jobs that write intermediate or final tables (staging, warehouse versions, stream
sinks and checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage visible to every
executor; nothing here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime re-planning, partition
# coalescing, skew-join splitting) and ANSI mode left on so that unguarded casts fail
# loudly; the jobs use try_cast and strict parsers where input may be dirty.
# Coalescing keeps the cluster's parallelism (the default): the booking x reading
# join's output is far larger than its inputs, and coalescing its shuffle to the
# advisory size would leave that output to a few tasks.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "innsight", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    On a cluster it raises when neither is set: job state in a machine-local folder
    would not survive the loss of an executor. In local mode (one machine, where
    every task sees the same disk) an unset folder is replaced by a new scratch
    folder, as in tests.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="innsight-local-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; jobs that write tables need a shared folder")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "innsight", f"{job}-{uuid.uuid4().hex}")
