"""Session settings the jobs are written for.

Timestamps are UTC instants; every date the jobs derive is computed in UTC
regardless of the session zone, but pinning the session to UTC keeps printed
values readable. Arrow batches carry whole HTML pages into the one Python step,
so the batch size is kept small enough that a batch of the largest pages stays
well inside a Python worker's memory. Streaming state (the current outcome per
run and URL, kept without a watermark so late results still count) lives in the
RocksDB state store, which keeps large state on local disk instead of the heap.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str | None = None, app_name: str = "vitrina", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    It is the cluster's ``spark.checkpoint.dir`` when set, else the session's
    warehouse folder (also a shared location on a cluster). Jobs that cut
    lineage or keep state between steps write under it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_vitrina_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")
