"""Session settings and the shared work folder.

Jobs that must survive the loss of an executor write their intermediate
state (streaming checkpoints, upsert logs, lineage cuts) under the shared
folder named by ``spark.checkpoint.dir``.  The library never invents a
machine-local folder: when the setting is missing it raises, so a cluster
run cannot silently write to one node's disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared checkpoint folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/clickflow/{job}/{uuid.uuid4().hex}"


def apply_defaults(spark: SparkSession) -> None:
    """Settings the library relies on: UTC times, adaptive execution and streaming state on disk.

    Event times are UTC instants; dates and hours are taken in UTC.  Adaptive
    execution coalesces small shuffle partitions and splits skewed ones (one
    kiosk account or one busy hour can hold a large share of all rows).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    use_rocksdb_state(spark)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, snapshotted to the checkpoint).

    Set this before a query's first start; a checkpoint keeps the provider
    it was created with.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "clickflow") -> SparkSession:
    """A local session for development runs; clusters build their own."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    apply_defaults(spark)
    spark.sparkContext.setLogLevel("ERROR")
    return spark
