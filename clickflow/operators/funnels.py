"""Conversion funnels: stage counts in one pass, then a few rows of arithmetic.

Every funnel reads the events once with a conditional aggregate (one
counter per stage) and turns the single result row into one row per stage
with ``stack``.  The arithmetic after that touches at most five rows.
Stage counts are counts of events, not sessions, so rates can exceed 100.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.numeric import drop_percent, percent
from clickflow.operators.events import (
    ADD_TO_CART, CHECKOUT_START, PRODUCT_VIEW, PURCHASE, SESSION_START,
    count_if_type, count_type, filter_dates,
)
from clickflow.operators.reference_sql import STORED, drop_pct, pct, utc_date

def _hundred():
    return F.lit(100).cast("decimal(12,2)")


def _zero():
    return F.lit(0).cast("decimal(12,2)")


def _stack(row: DataFrame, stages: list[tuple[int, str, str]], keep: list[str] | None = None) -> DataFrame:
    """Turn one row of stage counters into one row per stage (stage_no, stage, count)."""
    keep = keep or []
    parts = ", ".join(f"{no}, '{name}', `{column}`" for no, name, column in stages)
    return row.selectExpr(*keep, f"stack({len(stages)}, {parts}) AS (stage_no, stage, count)")


def conversion_funnel(stored: DataFrame, day=dt.date(2026, 3, 13)) -> DataFrame:
    """The five-stage funnel of one day, as percent of session starts.

    Counts are NULL on a day without events (an aggregate of nothing), and
    the Sessions row is always 100.00.
    """
    counts = filter_dates(stored, day, day).agg(
        count_type(SESSION_START).alias("s"), count_type(PRODUCT_VIEW).alias("v"),
        count_type(ADD_TO_CART).alias("c"), count_type(CHECKOUT_START).alias("k"),
        count_type(PURCHASE).alias("p"),
    )
    stages = [(1, "Sessions", "s"), (2, "Views", "v"), (3, "Carts", "c"),
              (4, "Checkouts", "k"), (5, "Purchases", "p")]
    rows = _stack(counts, stages, keep=["s AS sessions"])
    rate = F.when(F.col("stage_no") == 1, _hundred()).otherwise(percent(F.col("count"), F.col("sessions")))
    return rows.select(
        F.col("stage_no").cast("int"), "stage", F.col("count").cast("long"),
        rate.alias("conversion_rate"),
    )


def _funnel_sql(where: str) -> str:
    """Events per type, joined to the list of stages; without any event there is no count at all."""
    return f"""
WITH {STORED}, chosen AS (SELECT event_type FROM stored {where}),
stages (stage_no, stage, event_type) AS (
  VALUES (1, 'Sessions', 'session_start'), (2, 'Views', 'product_view'), (3, 'Carts', 'add_to_cart'),
         (4, 'Checkouts', 'checkout_start'), (5, 'Purchases', 'purchase')),
found AS (SELECT event_type, count(*) AS times FROM chosen GROUP BY event_type),
counted AS (
  SELECT stage_no, stage, CASE WHEN EXISTS (FROM chosen) THEN coalesce(times, 0) END AS count
  FROM stages LEFT JOIN found USING (event_type))
SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, count,
       CASE stage WHEN 'Sessions' THEN CAST(100 AS DECIMAL(12,2))
                  ELSE {pct('count', "(SELECT count FROM counted WHERE stage = 'Sessions')")} END AS conversion_rate
FROM counted
"""


CONVERSION_FUNNEL_SQL = _funnel_sql(f"WHERE {utc_date()} = DATE '2026-03-13'")


def _all_time_counts(stored: DataFrame) -> DataFrame:
    return stored.agg(
        count_if_type(SESSION_START).alias("s"), count_if_type(PRODUCT_VIEW).alias("v"),
        count_if_type(ADD_TO_CART).alias("c"), count_if_type(CHECKOUT_START).alias("k"),
        count_if_type(PURCHASE).alias("p"),
    )


def funnel_all_time(stored: DataFrame) -> DataFrame:
    """Dashboard funnel over all events; every stage is 100.00 when there are no session starts."""
    stages = [(1, "Sessions", "s"), (2, "Product Views", "v"), (3, "Add to Cart", "c"),
              (4, "Checkout", "k"), (5, "Purchase", "p")]
    rows = _stack(_all_time_counts(stored), stages, keep=["s AS sessions"])
    share = F.when(F.col("sessions") == 0, _hundred()).otherwise(percent(F.col("count"), F.col("sessions")))
    return rows.select(F.col("stage_no").cast("int"), "stage", F.col("count").cast("long"),
                       share.alias("pct"))


_COUNTS_SQL = f"""
WITH {STORED}, c AS (
  SELECT count(*) FILTER (WHERE event_type = 'session_start') AS s,
         count(*) FILTER (WHERE event_type = 'product_view') AS v,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS c,
         count(*) FILTER (WHERE event_type = 'checkout_start') AS k,
         count(*) FILTER (WHERE event_type = 'purchase') AS p
  FROM stored)
"""

FUNNEL_ALL_TIME_SQL = _COUNTS_SQL + f""",
r AS (
  SELECT 1 AS stage_no, 'Sessions' AS stage, s AS count, s AS sessions FROM c UNION ALL
  SELECT 2, 'Product Views', v, s FROM c UNION ALL SELECT 3, 'Add to Cart', c, s FROM c UNION ALL
  SELECT 4, 'Checkout', k, s FROM c UNION ALL SELECT 5, 'Purchase', p, s FROM c)
SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, count,
       CASE WHEN sessions = 0 THEN CAST(100 AS DECIMAL(12,2)) ELSE {pct('count', 'sessions')} END AS pct
FROM r
"""


def funnel_dropoff(stored: DataFrame) -> DataFrame:
    """Converted and dropped percent between successive stages (view, cart, checkout, purchase).

    A zero previous count gives 0.00 converted and 100.00 dropped.
    """
    counts = _all_time_counts(stored)
    steps = "stack(3, 1, 'view_to_cart', v, c, 2, 'cart_to_checkout', c, k, 3, 'checkout_to_purchase', k, p)"
    rows = counts.selectExpr(f"{steps} AS (step_no, step, prev, next)")
    converted = F.when(F.col("prev") == 0, _zero()).otherwise(percent(F.col("next"), F.col("prev")))
    return rows.select(F.col("step_no").cast("int"), "step", converted.alias("converted")).withColumn(
        "dropped", (_hundred() - F.col("converted")).cast("decimal(12,2)"))


FUNNEL_DROPOFF_SQL = _COUNTS_SQL + f""",
r AS (
  SELECT 1 AS step_no, 'view_to_cart' AS step, v AS prev, c AS next FROM c UNION ALL
  SELECT 2, 'cart_to_checkout', c, k FROM c UNION ALL
  SELECT 3, 'checkout_to_purchase', k, p FROM c),
t AS (SELECT step_no, step,
        CASE WHEN prev = 0 THEN CAST(0 AS DECIMAL(12,2)) ELSE {pct('next', 'prev')} END AS converted FROM r)
SELECT CAST(step_no AS INTEGER) AS step_no, step, converted,
       CAST(100 - converted AS DECIMAL(12,2)) AS dropped FROM t
"""


def view_conversion(stored: DataFrame) -> DataFrame:
    """Purchases per hundred product views; views are floored at one."""
    return stored.agg(
        count_if_type(PRODUCT_VIEW).alias("views"), count_if_type(PURCHASE).alias("purchases"),
    ).withColumn("conversion", percent(F.col("purchases"), F.greatest(F.col("views"), F.lit(1))))


VIEW_CONVERSION_SQL = _COUNTS_SQL + f"""
SELECT v AS views, p AS purchases, {pct('p', 'greatest(v, 1)')} AS conversion FROM c
"""


def conversion_vs_target(stored: DataFrame, target: float = 10) -> DataFrame:
    """Purchases per hundred session starts (0.00 without sessions) and whether it meets ``target``."""
    counts = _all_time_counts(stored)
    conversion = F.coalesce(percent(F.col("p"), F.col("s")), _zero())
    return counts.select(conversion.alias("conversion")).withColumn(
        "target_met", F.col("conversion") >= F.lit(target))


CONVERSION_VS_TARGET_SQL = _COUNTS_SQL + f""",
r AS (SELECT coalesce({pct('p', 's')}, CAST(0 AS DECIMAL(12,2))) AS conversion FROM c)
SELECT conversion, conversion >= 10 AS target_met FROM r
"""


def purchase_funnel(stored: DataFrame) -> DataFrame:
    """Four stages without views: percent of sessions and drop from the previous stage."""
    counts = _all_time_counts(stored)
    stages = ("stack(4, 1, 'session_start', s, CAST(NULL AS BIGINT), 2, 'add_to_cart', c, s, "
              "3, 'checkout_start', k, c, 4, 'purchase', p, k)")
    rows = counts.selectExpr("s AS sessions", f"{stages} AS (stage_no, stage, count, prev)")
    return rows.select(
        F.col("stage_no").cast("int"), "stage", F.col("count").cast("long"),
        percent(F.col("count"), F.col("sessions")).alias("pct_of_sessions"),
        drop_percent(F.col("count"), F.col("prev")).alias("drop_pct"),
    )


PURCHASE_FUNNEL_SQL = _COUNTS_SQL + f""",
r AS (
  SELECT 1 AS stage_no, 'session_start' AS stage, s AS count, CAST(NULL AS BIGINT) AS prev, s AS sessions FROM c UNION ALL
  SELECT 2, 'add_to_cart', c, s, s FROM c UNION ALL
  SELECT 3, 'checkout_start', k, c, s FROM c UNION ALL
  SELECT 4, 'purchase', p, k, s FROM c)
SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, count,
       {pct('count', 'sessions')} AS pct_of_sessions, {drop_pct('count', 'prev')} AS drop_pct
FROM r
"""



def session_funnel_by_device(stored: DataFrame) -> DataFrame:
    """Per session date and device: sessions reaching each stage, counted by session.

    The event funnels count events, so one shopper viewing ten products
    counts ten times; this one counts each session once per stage it
    reached.  A session's date and device are those of its earliest event
    (ties: smallest event id).
    """
    per_session = stored.groupBy("session_id").agg(
        F.min(F.struct("event_time", "event_id", "device")).alias("_first"),
        *[F.bool_or(F.col("event_type") == t).alias(t) for t in
          (PRODUCT_VIEW, ADD_TO_CART, CHECKOUT_START, PURCHASE)],
    )
    out = per_session.groupBy(
        F.to_date("_first.event_time").alias("session_date"), F.col("_first.device").alias("device"),
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col(PRODUCT_VIEW)).cast("long").alias("viewed"),
        F.count_if(F.col(ADD_TO_CART)).cast("long").alias("carted"),
        F.count_if(F.col(CHECKOUT_START)).cast("long").alias("checked_out"),
        F.count_if(F.col(PURCHASE)).cast("long").alias("purchased"),
    )
    return out.withColumn("conversion", percent(F.col("purchased"), F.col("sessions")))


SESSION_FUNNEL_BY_DEVICE_SQL = f"""
WITH {STORED}, s AS (
  SELECT session_id, arg_min_null(event_time, (event_time, event_id)) AS t,
         arg_min_null(device, (event_time, event_id)) AS device,
         bool_or(event_type = 'product_view') AS v, bool_or(event_type = 'add_to_cart') AS c,
         bool_or(event_type = 'checkout_start') AS k, bool_or(event_type = 'purchase') AS p
  FROM stored GROUP BY 1),
g AS (SELECT CAST(timezone('UTC', t) AS DATE) AS session_date, device, count(*) AS sessions,
             count(*) FILTER (WHERE v) AS viewed, count(*) FILTER (WHERE c) AS carted,
             count(*) FILTER (WHERE k) AS checked_out, count(*) FILTER (WHERE p) AS purchased
      FROM s GROUP BY 1, 2)
SELECT *, {pct('purchased', 'sessions')} AS conversion FROM g
"""
