"""Session settings and the shared work folder.

Jobs that must cut lineage or stage data write under the folder the cluster
names in `spark.checkpoint.dir`; they never fall back to a machine-local
temporary folder, which other executors could not see.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a deployment should carry. Adaptive execution re-plans joins at run
# time (broadcasting a side only when its measured size is under the
# threshold), coalesces small shuffle partitions and splits skewed ones.
# Python functions get their rows in batches of bounded bytes, so long texts do
# not fill an executor's memory.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "wardline", **conf: str) -> SparkSession:
    """A session with the recommended settings, plus any given ones."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails if none is set."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach"
        )
    return root.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/wardline-{purpose}-{uuid.uuid4().hex[:12]}"
