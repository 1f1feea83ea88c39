"""Exact global ranks without funnelling every row through one task.

``row_number().over(Window.orderBy(...))`` with no partition moves the whole
input into a single partition.  ``global_rank`` instead range-partitions the
rows on the ordering (Spark samples the keys to pick the boundaries),
numbers them inside each partition, and adds the number of rows held by all
earlier partitions.  The per-partition counts are one row per partition, a
bound set by the partition count rather than by the data, so they are
broadcast.  The numbered rows are checkpointed to the shared checkpoint
folder first, so the counts and the numbering read the same materialised
partitions and a lost executor does not re-draw them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.config import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) for the ranks
    to be reproducible.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))).alias("_local"),
    ).checkpoint(eager=True)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"),
    ).fillna(0, subset=["_before"])
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_before") + F.col("_local") + 1).cast("long"))
        .drop("_part", "_local", "_before")
    )
