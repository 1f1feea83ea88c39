"""File sources and sinks: JSON lines, the date-partitioned event table, exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.operators.events import event_date


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType,
               timestamp_format: str | None = None) -> DataFrame:
    """One event per line, read with a fixed schema (no inference pass over the data)."""
    reader = spark.read.schema(schema)
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    return reader.json(path)


def write_jsonl(events: DataFrame, path: str, timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS") -> None:
    """Write events as JSON lines (NULL fields left out, times with microseconds)."""
    events.write.option("timestampFormat", timestamp_format).json(path)


def stamp_ingestion(events: DataFrame, column: str = "ingested_at", now: Column | None = None) -> DataFrame:
    """Add the load time (the query's current timestamp, or ``now`` for reproducible runs)."""
    return events.withColumn(column, now if now is not None else F.current_timestamp())


def write_event_table(events: DataFrame, path: str, mode: str = "append") -> None:
    """Store events partitioned by UTC event date, sorted by time inside each file.

    Rows are dealt by ranges of date and time, so a busy day is written by
    several tasks.  Date partitions let date filters skip whole folders; sorting by time
    inside the files keeps row-group statistics tight for time-range and
    id lookups.
    """
    (events.withColumn("event_date", event_date())
     .repartitionByRange("event_date", "event_time", "event_id")
     .sortWithinPartitions("event_date", "event_time", "event_id")
     .write.mode(mode).partitionBy("event_date").parquet(path))


def export_tables(spark: SparkSession, tables: dict[str, str], target: str, fmt: str = "parquet") -> list[str]:
    """Copy each named table (name -> path of its Parquet data) to ``target/name`` in ``fmt``."""
    written = []
    for name, path in tables.items():
        out = f"{target.rstrip('/')}/{name}"
        spark.read.parquet(path).write.format(fmt).mode("errorifexists").save(out)
        written.append(out)
    return written


def union_topics(*streams: DataFrame) -> DataFrame:
    """Merge per-topic inputs with different columns into one frame (missing columns NULL)."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)
