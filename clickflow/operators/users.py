"""User-level reports: RFM scores, weekly cohort retention, new and returning users.

User activity is first reduced to one row per user and period (week or
day), which bounds even the busiest account (a shop kiosk) to one row per
period before any join on ``user_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.numeric import percent
from clickflow.operators.events import PURCHASE, event_date
from clickflow.operators.ranking import global_rank
from clickflow.operators.reference_sql import STORED, pct, utc_date


def _known_users(stored: DataFrame) -> DataFrame:
    return stored.filter(F.col("user_id").isNotNull() & (F.col("user_id") != ""))


def user_rfm(stored: DataFrame, as_of=dt.date(2026, 3, 16), buckets: int = 5) -> DataFrame:
    """Recency, frequency and monetary value per purchasing user, with quintile scores.

    A score is ``1 + floor(buckets * (rank - 1) / n)`` where ``rank`` is the
    user's exact position among all purchasing users (frequency and monetary
    ascending, recency descending, ties by ``user_id``).  Ranks come from
    ``global_rank``, which never gathers all users in one task.
    """
    users = (
        _known_users(stored).filter(F.col("event_type") == PURCHASE)
        .groupBy("user_id")
        .agg(
            F.datediff(F.lit(as_of).cast("date"), F.to_date(F.max("event_time"))).alias("recency_days"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("monetary"),
        )
    )
    ranked = global_rank(users, [F.col("frequency").asc(), F.col("user_id").asc()], "_rf")
    ranked = global_rank(ranked, [F.col("monetary").asc(), F.col("user_id").asc()], "_rm")
    ranked = global_rank(ranked, [F.col("recency_days").desc(), F.col("user_id").asc()], "_rr")
    total = ranked.agg(F.count(F.lit(1))).scalar()

    def score(rank_col: str):
        return (F.lit(1) + F.floor(F.lit(buckets) * (F.col(rank_col) - 1) / total)).cast("int")

    return ranked.select(
        "user_id", "recency_days", "frequency", "monetary",
        score("_rr").alias("r_score"), score("_rf").alias("f_score"), score("_rm").alias("m_score"),
    )


USER_RFM_SQL = f"""
WITH {STORED}, u AS (
  SELECT user_id, CAST(DATE '2026-03-16' - CAST(timezone('UTC', max(event_time)) AS DATE) AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS monetary
  FROM stored WHERE event_type = 'purchase' AND user_id IS NOT NULL AND user_id <> '' GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY frequency, user_id) AS rf,
             row_number() OVER (ORDER BY monetary, user_id) AS rm,
             row_number() OVER (ORDER BY recency_days DESC, user_id) AS rr,
             count(*) OVER () AS n FROM u)
SELECT user_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rf - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rm - 1) / n) AS INTEGER) AS m_score
FROM r
"""


def weekly_retention(stored: DataFrame) -> DataFrame:
    """Share of each first-activity week's users active in each later week (weeks start Monday)."""
    week = F.to_date(F.date_trunc("week", "event_time"))
    active = _known_users(stored).select("user_id", week.alias("week")).distinct()
    # One row per user and week: a per-user window holds at most one row per week.
    with_cohort = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    offsets = with_cohort.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    sizes = offsets.filter(F.col("week_offset") == 0).select("cohort_week", F.col("active_users").alias("cohort_users"))
    return offsets.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_users", "active_users",
        percent(F.col("active_users"), F.col("cohort_users")).alias("retention"),
    )


WEEKLY_RETENTION_SQL = f"""
WITH {STORED}, a AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', event_time)) AS DATE) AS week
  FROM stored WHERE user_id IS NOT NULL AND user_id <> ''),
c AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY 1),
o AS (SELECT c.cohort_week, CAST((a.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active_users
      FROM a JOIN c USING (user_id) GROUP BY 1, 2)
SELECT o.cohort_week, o.week_offset, s.cohort_users, o.active_users,
       {pct('o.active_users', 's.cohort_users')} AS retention
FROM o JOIN s USING (cohort_week)
"""


def new_vs_returning_users(stored: DataFrame) -> DataFrame:
    """Per date: active users split into first-day and returning users, and purchasing users."""
    daily = _known_users(stored).groupBy("user_id", event_date().alias("event_date")).agg(
        F.bool_or(F.col("event_type") == PURCHASE).alias("purchased"))
    # One row per user and day: a per-user window holds at most one row per day.
    joined = daily.withColumn("first_date", F.min("event_date").over(Window.partitionBy("user_id")))
    out = joined.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("event_date") == F.col("first_date")).cast("long").alias("new_users"),
        F.count_if(F.col("purchased")).cast("long").alias("purchasing_users"),
    )
    return out.select(
        "event_date", "active_users", "new_users",
        (F.col("active_users") - F.col("new_users")).alias("returning_users"), "purchasing_users")


NEW_VS_RETURNING_USERS_SQL = f"""
WITH {STORED}, d AS (
  SELECT user_id, {utc_date()} AS event_date, bool_or(event_type = 'purchase') AS purchased
  FROM stored WHERE user_id IS NOT NULL AND user_id <> '' GROUP BY 1, 2),
f AS (SELECT user_id, min(event_date) AS first_date FROM d GROUP BY 1)
SELECT event_date, count(*) AS active_users, count(*) FILTER (WHERE event_date = first_date) AS new_users,
       count(*) FILTER (WHERE event_date > first_date) AS returning_users,
       count(*) FILTER (WHERE purchased) AS purchasing_users
FROM d JOIN f USING (user_id) GROUP BY 1
"""


def repeat_purchase_interval(stored: DataFrame) -> DataFrame:
    """Per week of first purchase: repeat buyers, their purchases and the mean days between purchases.

    A buyer's mean gap between consecutive purchases is ``(last - first) /
    (purchases - 1)``, so it needs only the first and last purchase time and
    the count per user - a single aggregation, with no per-user ordering
    that would put one busy account's purchases into one task.  Only users
    with two or more purchases count.
    """
    per_user = (
        _known_users(stored).filter(F.col("event_type") == PURCHASE)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        .filter(F.col("n") >= 2)
    )
    gap_days = (F.unix_micros("last") - F.unix_micros("first")) / (F.col("n") - 1) / F.lit(86_400_000_000)
    return (
        per_user.groupBy(F.to_date(F.date_trunc("week", "first")).alias("cohort_week"))
        .agg(
            F.count(F.lit(1)).alias("repeat_buyers"),
            F.sum("n").cast("long").alias("purchases"),
            F.avg(gap_days).cast("double").alias("avg_days_between"),
        )
    )


REPEAT_PURCHASE_INTERVAL_SQL = f"""
WITH {STORED}, u AS (
  SELECT user_id, count(*) AS n, min(event_time) AS first_t, max(event_time) AS last_t
  FROM stored WHERE event_type = 'purchase' AND user_id IS NOT NULL AND user_id <> '' GROUP BY 1
  HAVING count(*) >= 2)
SELECT CAST(date_trunc('week', timezone('UTC', first_t)) AS DATE) AS cohort_week, count(*) AS repeat_buyers,
       CAST(sum(n) AS BIGINT) AS purchases,
       avg((epoch_us(last_t) - epoch_us(first_t)) / (n - 1) / 86400000000.0) AS avg_days_between
FROM u GROUP BY 1
"""
