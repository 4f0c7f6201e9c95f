"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes.  UTC keeps date and hour boundaries stable;
# AQE lets Spark coalesce small shuffle partitions and split skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings above on a live session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage, keep streaming checkpoints or write result tables
    put them under this folder so that any executor can read them back after
    a failure.  On a cluster the setting must be present; a session on a single
    machine that names none gets a scratch folder of its own.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not context.master.startswith("local") or context.master.startswith("local-cluster"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; point it at a shared folder "
                    "(for example an object-store or HDFS path) before running this job")
            root = tempfile.mkdtemp(prefix="alarmscope-checkpoints-")
        context.setCheckpointDir(root)
    return context.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
