"""Streaming sinks for the live metrics: snapshot upserts, history appends,
counters and the console.

Every sink that writes is keyed by the micro-batch id: a batch that is
retried after a failure rewrites exactly its own output, so the sinks are
idempotent even though ``foreachBatch`` delivers at least once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.operators.metrics import merge_snapshot, metric_history_rows, snapshot_rows
from clickflow.streaming.runner import finished_writes

SNAPSHOT_SCHEMA = "metric_key string, window_start timestamp, value_json string"


def _latest_version(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """The newest version (one older than ``before``, if given); other versions are not opened."""
    done = [n for n in finished_writes(spark, folder, "version") if before is None or n < before]
    return spark.read.parquet(f"{folder}/version={done[-1]}") if done else None


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The current snapshot: the newest version written by ``snapshot_sink``."""
    current = _latest_version(spark, folder)
    return current if current is not None else spark.createDataFrame([], SNAPSHOT_SCHEMA)


def snapshot_sink(folder: str, ttl_seconds: int = 300):
    """A ``foreachBatch`` function upserting per-minute metrics into the snapshot.

    Each batch merges its newest window per metric into the previous
    version (a late older window never replaces a newer one) and writes the
    result as version ``batch_id`` with an expiry time ``ttl_seconds`` after
    its window.  Readers take the newest version.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = _latest_version(spark, folder, batch_id)
        updates = snapshot_rows(batch)
        merged = merge_snapshot(previous.select("metric_key", "window_start", "value_json"), updates) \
            if previous is not None else updates
        (merged.withColumn("expires_at", F.col("window_start") + F.make_dt_interval(secs=F.lit(ttl_seconds)))
         .write.mode("overwrite").parquet(f"{folder}/version={batch_id}"))
    return write


def history_sink(folder: str):
    """A ``foreachBatch`` function appending (window_start, metric_name, metric_value) rows.

    Rows are written under the batch id, so a retry overwrites its own rows
    instead of repeating them.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        metric_history_rows(batch).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    return write


def increment_counters(counters: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add deltas (``key``, ``delta``; a missing delta counts 1) to named counters (``key``, ``value``)."""
    d = deltas.select("key", F.coalesce(F.col("delta"), F.lit(1)).cast("long").alias("value"))
    return counters.select("key", F.col("value").cast("long")).unionByName(d).groupBy("key").agg(
        F.sum("value").alias("value"))


def console_sink(stream: DataFrame, mode: str = "update", trigger_seconds: int | None = None) -> StreamingQuery:
    """Print a stream without truncating values (for watching a pipeline by hand)."""
    writer = stream.writeStream.outputMode(mode).format("console").option("truncate", "false")
    if trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()
