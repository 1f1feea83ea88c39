"""The clean event table: one row per event, stored by date, brought up to date after each load.

Reports that read it skip the de-duplication of the raw history, and those
on one date open only that date's files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.config import ensure_checkpoint_dir
from clickflow.plans.history import one_row_per_event, read_table_or_empty, without_known
from clickflow.sources.files import write_event_table


def _nulls_last(value: Column, kind: T.DataType) -> Column:
    """The value in a form that sorts nested NULLs last."""
    if isinstance(kind, T.StructType):
        fields = [part for f in kind.fields for part in (
            value[f.name].isNull().alias(f"no_{f.name}"), _nulls_last(value[f.name], f.dataType).alias(f.name))]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda item: F.struct(
            item.isNull().alias("none"), _nulls_last(item, kind.elementType).alias("item")))
    return value


def first_copies(events: DataFrame) -> DataFrame:
    """The copy of each event that was loaded first.

    Of different copies loaded at the same instant, the one with the smallest
    values counts, column by column and NULLs last, so the order of the rows
    never matters.
    """
    rest = [_nulls_last(F.col(f.name), f.dataType).asc_nulls_last()
            for f in events.schema.fields if f.name not in ("event_id", "ingested_at")]
    copies = Window.partitionBy("event_id").orderBy(F.col("ingested_at").asc_nulls_last(), *rest)
    return events.withColumn("_copy_no", F.row_number().over(copies)).filter("_copy_no = 1").drop("_copy_no")


def update_event_table(spark: SparkSession, table: str, loaded: DataFrame) -> None:
    """Add the events in ``loaded`` that the table does not hold yet.

    Stored rows never change, dates without new events are not touched, and
    loading the same rows again adds nothing.  Loads must come in the order
    of their ``ingested_at``, as the first copy of an event stays.
    """
    ensure_checkpoint_dir(spark)
    stored = read_table_or_empty(spark, table, loaded.schema)
    new = without_known(one_row_per_event(loaded, first_copies), stored)
    if not new.isEmpty():
        write_event_table(new, table)


def read_event_table(spark: SparkSession, table: str) -> DataFrame:
    """The clean events with their ``event_date``, by which reports skip other dates' files."""
    return spark.read.parquet(table)
