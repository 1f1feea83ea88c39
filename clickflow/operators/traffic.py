"""Traffic volume reports: filled hourly series, hour-of-day baselines, daily sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.time import ts_literal
from clickflow.operators.events import event_date, prune_dates
from clickflow.operators.products import SKETCH_RSD
from clickflow.operators.reference_sql import STORED

RANGE_START = dt.datetime(2026, 3, 2)
RANGE_END = dt.datetime(2026, 3, 16)


def hour_grid(spark: SparkSession, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One row per hour in ``[start, end)``, generated by Spark (a range of hours, not data)."""
    first = int(start.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600
    last = int(end.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600
    return spark.range(first, last).select(
        F.timestamp_seconds(F.col("id") * 3600).alias("hour_start"))


def hourly_volume(stored: DataFrame, start: dt.datetime = RANGE_START,
                  end: dt.datetime = RANGE_END) -> DataFrame:
    """Events and distinct users for every hour of ``[start, end)``, 0 for empty hours."""
    lo = ts_literal(start)
    hi = ts_literal(end)
    last_day = (end - dt.timedelta(microseconds=1)).date()
    counts = (
        prune_dates(stored.filter((F.col("event_time") >= lo) & (F.col("event_time") < hi)), start.date(), last_day)
        .groupBy(F.date_trunc("hour", "event_time").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users"))
    )
    return (
        hour_grid(stored.sparkSession, start, end)
        .join(counts, "hour_start", "left")
        .select("hour_start", F.coalesce("events", F.lit(0)).cast("long").alias("events"),
                F.coalesce("users", F.lit(0)).cast("long").alias("users"))
    )


def volume_anomalies_filled(stored: DataFrame, start: dt.datetime = RANGE_START,
                            end: dt.datetime = RANGE_END, low: int = 10, high: int = 10000) -> DataFrame:
    """Every hour of the range with its volume; hours under ``low`` or over ``high`` are flagged."""
    kind = F.when(F.col("events") < low, "low").when(F.col("events") > high, "high")
    return hourly_volume(stored, start, end).withColumn("kind", kind)


VOLUME_ANOMALIES_FILLED_SQL = f"""
WITH {STORED},
g AS (SELECT unnest(range(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-16 00:00:00+00', INTERVAL 1 HOUR)) AS hour_start),
c AS (SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS events, count(DISTINCT user_id) AS users
      FROM stored WHERE event_time >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-03-16 00:00:00+00'
      GROUP BY 1)
SELECT g.hour_start, coalesce(c.events, 0) AS events, coalesce(c.users, 0) AS users,
       CASE WHEN coalesce(c.events, 0) < 10 THEN 'low' WHEN coalesce(c.events, 0) > 10000 THEN 'high' END AS kind
FROM g LEFT JOIN c ON g.hour_start = c.hour_start
"""


def traffic_baseline_anomalies(stored: DataFrame, start: dt.datetime = RANGE_START,
                               end: dt.datetime = RANGE_END, threshold: float = 3.0) -> DataFrame:
    """Hours whose volume is more than ``threshold`` population standard deviations
    from the mean of the same hour of day over the range."""
    hourly = hourly_volume(stored, start, end).withColumn("hod", F.hour("hour_start"))
    baseline = hourly.groupBy("hod").agg(
        F.avg("events").alias("expected"), F.stddev_pop("events").alias("sd"))
    return (
        hourly.join(baseline, "hod")
        .filter((F.col("sd") != 0) & (F.abs(F.col("events") - F.col("expected")) > threshold * F.col("sd")))
        .select("hour_start", "events", F.col("expected").cast("double"),
                ((F.col("events") - F.col("expected")) / F.col("sd")).cast("double").alias("z"))
    )


TRAFFIC_BASELINE_ANOMALIES_SQL = f"""
WITH {STORED},
g AS (SELECT unnest(range(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-16 00:00:00+00', INTERVAL 1 HOUR)) AS hour_start),
c AS (SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS events
      FROM stored WHERE event_time >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-03-16 00:00:00+00'
      GROUP BY 1),
h AS (SELECT g.hour_start, coalesce(c.events, 0) AS events, hour(g.hour_start) AS hod
      FROM g LEFT JOIN c ON g.hour_start = c.hour_start),
b AS (SELECT hod, avg(events) AS expected, stddev_pop(events) AS sd FROM h GROUP BY 1)
SELECT h.hour_start, h.events, b.expected, (h.events - b.expected) / b.sd AS z
FROM h JOIN b USING (hod) WHERE b.sd <> 0 AND abs(h.events - b.expected) > 3 * b.sd
"""


def approx_daily_users(events: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Per date: HyperLogLog++ estimates of distinct users and sessions.

    Every delivered row counts; repeats do not change a distinct estimate,
    so no deduplication shuffle is needed.  Sketch state is fixed per date.
    """
    return events.groupBy(event_date().alias("event_date")).agg(
        F.approx_count_distinct("user_id", rsd).alias("users"),
        F.approx_count_distinct("session_id", rsd).alias("sessions"),
    )
