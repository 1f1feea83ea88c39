"""Live metrics computed incrementally from an event stream.

Each function takes a streaming DataFrame of events (the stored event
schema), runs one checkpointed query under ``folder`` and returns the final
result as a batch DataFrame read back from the query's output.

Exact distinct counts per window are kept as state per (window, id): the
stream counts rows per window and user (or session), and the final table
folds those rows per window.  State is spread over many keys instead of one
growing set per window, so a busy minute does not become one huge state
row.  By default no watermark is set, so no row is ever dropped as late
and state grows with the windows and ids seen (right for replaying a
finite history).  On an endless stream pass ``lateness`` (for example
``"72 hours"``): windows older than the watermark are then evicted from
state, and rows arriving later than that are dropped.  State lies on local
disk, not in executor memory (``clickflow.config.use_rocksdb_state``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.numeric import money_mean, per_second, ratio_half_up
from clickflow.operators.events import ADD_TO_CART, PRODUCT_VIEW, PURCHASE
from clickflow.operators.windows import rank_in_windows, rank_sorted, type_counts, window_of
from clickflow.streaming.runner import all_rows, last_batch, latest_rows, run_upserts


def _paths(folder: str, name: str) -> tuple[str, str]:
    return f"{folder}/{name}/out", f"{folder}/{name}/checkpoint"


def _run(stream: DataFrame, folder: str, name: str, mode: str = "update", transform=None,
         keys: list[str] | None = None) -> str:
    out, checkpoint = _paths(folder, name)
    run_upserts(stream, out, checkpoint, mode=mode, transform=transform, keys=keys)
    return out


def _schema(spark: SparkSession, ddl: str) -> T.StructType:
    return spark.createDataFrame([], ddl).schema


def with_lateness(stream: DataFrame, lateness: str | None) -> DataFrame:
    """Add an event-time watermark when an allowed lateness is given."""
    return stream.withWatermark("event_time", lateness) if lateness else stream


def _per_window_and_id(stream: DataFrame, folder: str, name: str, width: str, id_col: str,
                       extra: list | None = None, lateness: str | None = None) -> DataFrame:
    """Stream rows counted per (window, id); returns the final (window, id, n, ...) table."""
    counts = with_lateness(stream, lateness).groupBy(window_of(width).alias("w"), F.col(id_col).alias("id")).agg(
        F.count(F.lit(1)).alias("n"), *(extra or []))
    flat = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "id", *[c for c in counts.columns if c not in ("w", "id")])
    out = _run(flat, folder, name, keys=["window_start", "id"])
    spark = stream.sparkSession
    return latest_rows(spark, out, ["window_start", "id"], flat.schema)


def active_users_per_minute(stream: DataFrame, folder: str, width: str = "1 minute",
                            lateness: str | None = None) -> DataFrame:
    per_user = _per_window_and_id(stream, folder, "active_users", width, "user_id", lateness=lateness)
    return per_user.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("n").cast("long").alias("total_events"))


def event_rate(stream: DataFrame, folder: str, width_seconds: int = 10,
               lateness: str | None = None) -> DataFrame:
    per_user = _per_window_and_id(stream, folder, "event_rate", f"{width_seconds} seconds", "user_id",
                                  lateness=lateness)
    agg = per_user.groupBy("window_start", "window_end").agg(
        F.sum("n").cast("long").alias("event_count"), F.count(F.lit(1)).alias("unique_users"))
    return agg.withColumn("events_per_second",
                          ratio_half_up(F.col("event_count"), F.lit(width_seconds)))


def volume_anomalies(stream: DataFrame, folder: str, width: str = "1 minute", low: int = 10,
                     high: int = 10000) -> DataFrame:
    per_user = _per_window_and_id(stream, folder, "volume", width, "user_id")
    agg = per_user.groupBy("window_start", "window_end").agg(
        F.sum("n").cast("long").alias("event_count"), F.count(F.lit(1)).alias("user_count"))
    kind = F.when(F.col("event_count") < low, "low").when(F.col("event_count") > high, "high")
    return agg.withColumn("kind", kind).filter(F.col("kind").isNotNull())


def cart_purchase_sessions(stream: DataFrame, folder: str, width: str = "5 minutes") -> DataFrame:
    relevant = stream.filter(F.col("event_type").isin(ADD_TO_CART, PURCHASE))
    per_session = _per_window_and_id(
        relevant, folder, "cart_purchase", width, "session_id",
        extra=[F.max((F.col("event_type") == ADD_TO_CART).cast("int")).alias("cart"),
               F.max((F.col("event_type") == PURCHASE).cast("int")).alias("bought")])
    return per_session.groupBy("window_start", "window_end").agg(
        F.count_if(F.col("cart") == 1).cast("long").alias("cart_sessions"),
        F.count_if(F.col("bought") == 1).cast("long").alias("purchase_sessions"))


def revenue_per_minute(stream: DataFrame, folder: str, width: str = "1 minute",
                       lateness: str | None = None) -> DataFrame:
    agg = with_lateness(stream, lateness).filter(F.col("event_type") == PURCHASE).groupBy(window_of(width).alias("w")).agg(
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
        F.count(F.lit(1)).alias("purchase_count"),
        F.count("total_amount").alias("_n"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "revenue", "purchase_count", "_n")
    out = _run(agg, folder, "revenue", keys=["window_start"])
    final = latest_rows(stream.sparkSession, out, ["window_start"], agg.schema)
    return final.select("window_start", "window_end", "revenue", "purchase_count",
                        money_mean(F.col("revenue"), F.col("_n")).alias("avg_order_value"))


def trending_products(stream: DataFrame, folder: str, width: str = "5 minutes", slide: str = "1 minute",
                      k: int = 10) -> DataFrame:
    counts = (
        stream.filter((F.col("event_type") == PRODUCT_VIEW) & F.col("product_id").isNotNull())
        .groupBy(window_of(width, slide).alias("w"), "product_id").agg(F.count(F.lit(1)).alias("views"))
        .select(F.col("w.start").alias("window_start"), "product_id", "views")
    )
    out = _run(counts, folder, "trending", keys=["window_start", "product_id"])
    final = latest_rows(stream.sparkSession, out, ["window_start", "product_id"], counts.schema)
    return rank_in_windows(final, k)


def running_type_counts(stream: DataFrame, folder: str) -> DataFrame:
    counts = type_counts(stream)
    out = _run(counts, folder, "type_counts", keys=["event_type"])
    return latest_rows(stream.sparkSession, out, ["event_type"], counts.schema)


def running_users(stream: DataFrame, folder: str) -> DataFrame:
    """Distinct non-empty users: each user is emitted once by a streaming de-duplication."""
    users = stream.filter(F.col("user_id").isNotNull() & (F.col("user_id") != "")).select(
        "user_id").dropDuplicates(["user_id"])
    out = _run(users, folder, "users", mode="append")
    return all_rows(stream.sparkSession, out, users.schema).agg(F.count(F.lit(1)).alias("users"))


def approx_running_users(stream: DataFrame, folder: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct non-empty users; the state is one fixed-size sketch."""
    est = stream.filter(F.col("user_id").isNotNull() & (F.col("user_id") != "")).agg(
        F.approx_count_distinct("user_id", rsd).alias("users"))
    out = _run(est, folder, "approx_users")
    return last_batch(stream.sparkSession, out, est.schema)


def running_rate(stream: DataFrame, folder: str) -> DataFrame:
    agg = stream.agg(F.count(F.lit(1)).alias("total_events"), F.min("event_time").alias("first_event"),
                     F.max("event_time").alias("last_event"))
    out = _run(agg, folder, "rate")
    final = last_batch(stream.sparkSession, out, agg.schema)
    span = F.coalesce(F.unix_micros("last_event") - F.unix_micros("first_event"), F.lit(0))
    return final.withColumn("events_per_second", per_second(F.col("total_events"), span))


def leaderboard(batch: DataFrame, k: int) -> DataFrame:
    order = [F.col("view_count").desc(), F.col("product_id").asc_nulls_first(),
             F.col("product_name").asc_nulls_first(), F.col("product_category").asc_nulls_first()]
    return rank_sorted(batch, order, k).select(
        "rank", "product_id", "product_name", "product_category", "view_count")


def running_top_products(stream: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """Cumulative top-k view groups; every trigger replaces the ranked leaderboard.

    Complete mode hands each trigger the full (catalogue-sized) count table;
    the sink ranks it and writes the top k under the batch id.
    """
    counts = (
        stream.filter(F.col("event_type") == PRODUCT_VIEW)
        .groupBy("product_id", "product_name", "product_category")
        .agg(F.count(F.lit(1)).alias("view_count"))
    )
    out = _run(counts, folder, "leaderboard", mode="complete",
               transform=lambda batch, _id: leaderboard(batch, k))
    schema = "rank int, product_id string, product_name string, product_category string, view_count bigint"
    return last_batch(stream.sparkSession, out, _schema(stream.sparkSession, schema))
