"""How much of the time the dashboard had a current value of each live metric."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.numeric import percent

HOUR = 3_600_000_000


def _with_next(rows: DataFrame) -> DataFrame:
    """``rows`` with ``following``, the next later ``begin`` of the same metric.

    Rows are ordered within an hour, and hours within a metric, so that a
    metric with a long history is spread over many tasks.
    """
    hourly = rows.withColumn("hour", F.floor(F.col("begin") / HOUR))
    inside = hourly.withColumn("following", F.lead("begin").over(Window.partitionBy("metric_key", "hour").orderBy("begin")))
    hours = hourly.groupBy("metric_key", "hour").agg(F.min("begin").alias("first")).withColumn(
        "later", F.lead("first").over(Window.partitionBy("metric_key").orderBy("hour"))).drop("first")
    return inside.join(hours, ["metric_key", "hour"]).withColumn("following", F.coalesce("following", "later")).drop("hour", "later")


def live_metric_uptime(store: DataFrame) -> DataFrame:
    """Per metric: its writes, how long it was live, and the gaps in between.

    A write is live until it expires or the next one replaces it.  The period
    is that of the whole store.  Of writes at one moment the largest value
    counts, then the latest expiry, where none is the latest.
    """
    moment, expiry = F.unix_micros("updated_at"), F.unix_micros("expires_at")
    first, last = store.agg(F.min(moment)).scalar(), store.agg(F.max(moment)).scalar()
    at_once = store.groupBy("metric_key", moment.alias("begin")).agg(
        F.count(F.lit(1)).alias("writes"),
        F.max(F.struct("value_json", expiry.isNull().alias("endless"), expiry.alias("expiry")))["expiry"].alias("expiry"))
    writes = at_once.groupBy("metric_key").agg(F.sum("writes").alias("writes"))

    end = F.least("expiry", "following", last)  # NULLs do not count
    live = _with_next(at_once).select("metric_key", "begin", end.alias("end")).filter("end > begin")
    gap = F.coalesce("following", last) - F.col("end")
    per_metric = _with_next(live).withColumn("gap", gap).groupBy("metric_key").agg(
        F.sum(F.col("end") - F.col("begin")).alias("live"), F.min("begin").alias("begin"),
        F.count_if(F.col("gap") > 0).alias("gaps"), F.max("gap").alias("longest"))

    before = F.coalesce("begin", last) - first  # the whole period for a metric that was never live
    seconds = lambda micros: F.call_function("div", micros, F.lit(1_000_000)).cast("long")
    total = F.coalesce("live", F.lit(0))
    return writes.join(per_metric, "metric_key", "left").select(
        "metric_key", "writes", seconds(total).alias("live_seconds"), percent(total, last - first).alias("live_percent"),
        (F.coalesce("gaps", F.lit(0)) + (before > 0).cast("long")).alias("gaps"),
        seconds(F.greatest("longest", before)).alias("longest_gap_seconds"))


LIVE_METRIC_UPTIME_SQL = """
WITH p AS (SELECT epoch_us(min(updated_at)) AS p0, epoch_us(max(updated_at)) AS p1 FROM metric_store),
w AS (SELECT metric_key, epoch_us(updated_at) AS u, coalesce(epoch_us(expires_at), 9000000000000000000) AS x FROM metric_store
      QUALIFY row_number() OVER (PARTITION BY metric_key, updated_at ORDER BY value_json DESC, expires_at DESC NULLS FIRST) = 1),
l AS (SELECT metric_key, u, least(x, lead(u, 1, p1) OVER (PARTITION BY metric_key ORDER BY u)) AS e FROM w, p),
edges AS (SELECT metric_key, u, e FROM l WHERE e > u
          UNION ALL SELECT DISTINCT metric_key, p1, p1 FROM metric_store, p),
g AS (SELECT metric_key, e - u AS live, u - lag(e, 1, p0) OVER (PARTITION BY metric_key ORDER BY u, e) AS gap FROM edges, p)
SELECT metric_key, (SELECT count(*) FROM metric_store m WHERE m.metric_key = g.metric_key) AS writes,
       CAST(sum(live) // 1000000 AS BIGINT) AS live_seconds,
       CAST(CASE WHEN any_value(p1 - p0) > 0 THEN (sum(live) * 20000 + any_value(p1 - p0)) // (2 * any_value(p1 - p0)) / 100 END
            AS DECIMAL(12,2)) AS live_percent,
       count(*) FILTER (gap > 0) AS gaps, max(gap) // 1000000 AS longest_gap_seconds
FROM g, p GROUP BY metric_key
"""
