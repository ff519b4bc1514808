"""Session settings the jobs rely on, and the shared work folder of stateful jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every deployment should carry. Times are computed and rendered in UTC;
# AQE coalesces small shuffle partitions and splits skewed ones at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def apply_recommended_conf(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Add :data:`RECOMMENDED_CONF` to a session builder."""
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder


def shared_work_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Stateful jobs keep their tables, topics and stream checkpoints below it, so
    they survive the loss of any executor. Raises when the session names none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared work root for one run of a stateful job."""
    return f"{shared_work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
