"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickflow.config import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node in ``links`` (columns ``a`` and ``b``, never NULL).

    Each round merges every node into its smallest neighbour and keeps only
    the links between different merged nodes, so the table shrinks quickly.
    Nodes of a component share one ``component`` value.  No link means no row.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = links.where("a <> b").select("a", "b")
    edges = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    merged = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    while not edges.isEmpty():
        into = edges.groupBy(F.col("a").alias("old")).agg(F.min("b").alias("least"))
        into = into.select("old", F.least("old", "least").alias("new")).checkpoint()
        merged = (
            merged.join(into, merged["component"] == into["old"], "left")
            .select("node", F.coalesce("new", "component").alias("component")).checkpoint()
        )
        other = into.select(F.col("old").alias("old_b"), F.col("new").alias("new_b"))
        edges = (
            edges.join(into, edges["a"] == into["old"]).join(other, F.col("b") == F.col("old_b"))
            .where("new <> new_b").select(F.col("new").alias("a"), F.col("new_b").alias("b"))
            .distinct().checkpoint()
        )
    return merged
