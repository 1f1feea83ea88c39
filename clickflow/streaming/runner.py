"""Run streaming aggregations to a durable, idempotent result table.

``run_upserts`` starts a checkpointed query whose micro-batches are written
by ``foreachBatch`` under their batch id (``<out>/_batch=<id>``, overwrite),
so a retried batch replaces its own output and never appends twice.  In
update mode each batch holds the rows that changed; ``latest_rows`` reads
the table back and keeps the newest version of every key, which is the
query's final result.  In complete mode every batch holds the whole result,
and ``last_batch`` reads the newest batch.

When the keys are known, every ``SUMMARY_EVERY``-th batch also writes a
summary with the newest version of every key so far.  A read then opens the
newest summary and the few batches after it, however long the query has run.

Streams are file sources with an explicit schema.  A query run with
``availableNow`` drains everything present and stops; re-running with the
same checkpoint resumes where the last run ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "_batch"
SUMMARY_EVERY = 20


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names one file (rather than a folder of files)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def file_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """A streaming read of ``path`` (a folder of files, or one file) with a fixed schema.

    A file source watches folders; a single file is read by watching its
    folder with a file-name filter.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_single_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def finished_writes(spark: SparkSession, folder: str, column: str) -> list[int]:
    """The numbers N, ascending, for which ``<folder>/<column>=N`` was written completely."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/{column}=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(status.getPath().getParent().getName().split("=")[1]) for status in found or ())


def batch_writer(out: str, transform: Callable[[DataFrame, int], DataFrame] | None = None,
                 keys: list[str] | None = None, summary_every: int = SUMMARY_EVERY):
    """A ``foreachBatch`` function writing each batch to ``<out>/_batch=<id>`` (idempotent).

    With ``keys``, every ``summary_every``-th batch also sums up the log.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch, batch_id) if transform else batch
        rows.write.mode("overwrite").parquet(f"{out}/{BATCH_COLUMN}={batch_id}")
        if keys and (batch_id + 1) % summary_every == 0:
            _newest(_log(batch.sparkSession, out, batch_id), keys).write.mode("overwrite").parquet(
                f"{_summaries(out)}/upto={batch_id}")
    return write


def _summaries(out: str) -> str:
    return f"{out}-summaries"


def _log(spark: SparkSession, out: str, before: int | None = None) -> DataFrame | None:
    """The newest summary (one older than batch ``before``, if given) and all batches after it; None without any."""
    done = [n for n in finished_writes(spark, _summaries(out), "upto") if before is None or n < before]
    since = done[-1] if done else -1
    batches = [f"{out}/{BATCH_COLUMN}={n}" for n in finished_writes(spark, out, BATCH_COLUMN) if n > since]
    parts = [spark.read.parquet(f"{_summaries(out)}/upto={since}")] if done else []
    if batches:
        parts.append(spark.read.option("basePath", out).parquet(*batches).withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("long")))
    return parts[0].unionByName(parts[-1]) if len(parts) > 1 else (parts or [None])[0]


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The newest version of each key, with its batch."""
    newest = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return (rows.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("long"))
            .withColumn("_version", F.row_number().over(newest)).filter("_version = 1").drop("_version"))


def run_upserts(stream: DataFrame, out: str, checkpoint: str, mode: str = "update",
                transform: Callable[[DataFrame, int], DataFrame] | None = None,
                name: str | None = None, wait: bool = True, keys: list[str] | None = None) -> StreamingQuery:
    """Start ``stream`` with an idempotent per-batch sink; drain the input and stop.

    Pass the ``keys`` by which ``latest_rows`` reads the result, so that the log is summed up.
    """
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(out, transform, keys))
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    if wait:
        query.awaitTermination()
    return query


def _read_batches(spark: SparkSession, out: str, schema) -> DataFrame:
    try:
        return spark.read.parquet(out)
    except Exception as err:  # no batch written yet: the result is empty
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def latest_rows(spark: SparkSession, out: str, keys: list[str], schema) -> DataFrame:
    """The newest version of each key across all written batches (update mode)."""
    rows = _log(spark, out)
    return spark.createDataFrame([], schema) if rows is None else _newest(rows, keys).drop(BATCH_COLUMN)


def last_batch(spark: SparkSession, out: str, schema) -> DataFrame:
    """The rows of the newest batch (complete mode, or one-row global aggregates)."""
    done = finished_writes(spark, out, BATCH_COLUMN)
    return spark.read.parquet(f"{out}/{BATCH_COLUMN}={done[-1]}") if done else spark.createDataFrame([], schema)


def all_rows(spark: SparkSession, out: str, schema) -> DataFrame:
    """Every row of every batch (append mode: each row was emitted once)."""
    rows = _read_batches(spark, out, schema)
    return rows.drop(BATCH_COLUMN) if BATCH_COLUMN in rows.columns else rows
