"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import gc
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and shuffle
# sizes at run time and splits skewed join partitions (hub pages, common words);
# the RocksDB state store keeps streaming state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "lexlink",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that holds checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Jobs that cut lineage or keep
    streaming state write below it, never to a machine-local folder. Only a
    ``local[...]`` session without the setting gets a fresh temporary folder,
    because there the machine is the whole cluster.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lexlink-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def free_finished_work(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and checkpoints of DataFrames that nothing refers to any more.

    Spark does so once their objects are collected in the driver, which holds few
    objects and may not collect them before a job of many rounds has filled the disk.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
