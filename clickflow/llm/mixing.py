"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key scaled by its quality weight
(Efraimidis and Spirakis), so good documents tend to come first.  A source
whose target exceeds its size is taken whole as often as it fits; the rest
comes from its documents in key order, until their sizes add up to it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, functions as F

from clickflow.config import ensure_checkpoint_dir
from clickflow.functions.joins import sent_if_small
from clickflow.llm.quality_rules import SYMBOLS

WORD = r"[^\x20\x09-\x0D]+"
#: Keys are first summed in this many ranges per source; only the range that reaches the target is sorted.
KEY_RANGES = 16_384
#: A source's documents meet its plan in this many groups, so that a large source is not one task's work.
SOURCE_PARTS = 64


def text_size(text: str = "text") -> Column:
    """Words of the text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_weight(text: str = "text") -> Column:
    """A quality weight from 0.05 to 1: lower the more of the text is symbols."""
    size = F.length(text)
    symbols = size - F.length(F.translate(text, SYMBOLS, ""))
    return F.when(size > 0, F.greatest(F.lit(0.05), 1 - 10 * symbols / size)).otherwise(0.05)


def share_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float],
                  total: float, most_epochs: float) -> dict[str | None, float]:
    """Split ``total`` by weight; no source gets more than ``most_epochs`` times its size.

    What a full source cannot take is shared among the others by weight.
    """
    targets, open_sources, left = {}, set(sizes), total
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] > most_epochs * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in open_sources}
        for source in full:
            targets[source] = float(most_epochs * sizes[source])
        left = total - sum(targets.values())
        open_sources -= full
    return targets


def mix_sources(docs: DataFrame, weigh: Callable[[list[str | None]], Mapping[str | None, float]],
                total_share: float = 1.0, most_epochs: float = 2.0, source: str = "source",
                weight: Column | None = None, seed: int = 42) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes it.

    ``weigh`` gets the sources by code point, NULL last, and returns their
    weights.  The mix holds ``total_share`` of all words.  One row per source
    passes through the driver.  Documents without words take no room and are
    taken only by whole epochs.  Identical rows are taken or left together;
    a rerun takes the same documents.  Input columns named like the results
    are replaced.
    """
    results = ("size", "source_size", "target", "copies")
    docs = docs.drop(*results)
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(c) for c in ("doc_id", source, "text")]), 11)
              + F.lit(0.5)) / F.lit(float(2**53))
    key = -F.log(chance) / (prose_weight() if weight is None else weight)
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    drawn = docs.select(F.col(source).alias("source"), text_size().alias("size"), key.alias("key")).checkpoint()

    sizes = {r["source"]: r["size"] for r in drawn.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = share_targets(sizes, weigh(names), total_share * sum(sizes.values()), most_epochs)
    plan = []
    for name in names:
        epochs = int(targets[name] // sizes[name]) if sizes[name] else 0
        plan.append((name, sizes[name], float(targets[name]), epochs, targets[name] - epochs * sizes[name]))
    plan = spark.createDataFrame(
        plan, "source string, source_size long, target double, epochs long, rest double")

    same_source = lambda a, b: a["source"].eqNullSafe(b["source"])
    last = _last_keys(drawn, plan.select("source", "rest"), same_source)
    plan = plan.join(last, same_source(plan, last), "left").drop(last["source"]).withColumnRenamed(
        "source", "_source").withColumn("_plan_part", F.explode(F.sequence(F.lit(0), F.lit(SOURCE_PARTS - 1)))).checkpoint()
    sized = docs.withColumns({"size": text_size(), "_key": key}).withColumn(
        "_part", F.pmod(F.hash("_key"), F.lit(SOURCE_PARTS)))
    taken = F.col("epochs") + F.coalesce((F.col("_key") <= F.col("last_key")).cast("long"), F.lit(0))
    return (
        sized.join(sent_if_small(plan), sized[source].eqNullSafe(plan["_source"]) & (F.col("_part") == F.col("_plan_part")))
        .withColumn("copies", taken)
        .select(*docs.columns, *results)
    )


def _last_keys(drawn: DataFrame, plan: DataFrame, same_source: Callable) -> DataFrame:
    """The largest key that each source's fractional epoch takes (no row if it takes none).

    A document is taken while at least half of it fits in the rest, so the
    sum misses the target by half a document at most.
    """
    # Keys run from 0 upwards without a limit; key / (1 + key) keeps their order within 0 to 1.
    ranged = drawn.where("size > 0").withColumn(
        "range", F.floor(F.col("key") / (1 + F.col("key")) * KEY_RANGES))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = (
        ranged.groupBy("source", "range").agg(F.sum("size").alias("held"))
        .withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0)))
    )
    reached = sums.join(plan, same_source(sums, plan)).where(
        (F.col("before") < F.col("rest")) & (F.col("before") + F.col("held") >= F.col("rest"))
    ).select(sums["source"].alias("_source"), F.col("range").alias("_range"), "before", "rest")
    edge = ranged.join(
        reached, ranged["source"].eqNullSafe(reached["_source"]) & (ranged["range"] == reached["_range"]))
    upto = Window.partitionBy("source").orderBy("key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    fits = F.col("before") + F.sum("size").over(upto) - F.col("size") / 2 <= F.col("rest")
    # Where not even the first document of the range fits, the source ends with the range before it.
    return edge.withColumn("fits", fits).groupBy("source").agg(
        F.coalesce(
            F.max(F.when(F.col("fits"), F.col("key"))),
            F.first(F.col("_range") / (KEY_RANGES - F.col("_range"))) - F.lit(1e-12),
        ).alias("last_key"))
