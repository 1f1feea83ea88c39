"""Event-time window metrics over batch input.

Windows are tumbling (or sliding for trending products) on ``event_time``,
aligned to the epoch, start included and end excluded.  These batch forms
state each metric exactly; ``clickflow.streaming`` computes the same metrics
incrementally from a stream and is tested against them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.numeric import half_up_sql, money_mean, per_second, percent, ratio_half_up
from clickflow.functions.time import ts_literal
from clickflow.operators.events import ADD_TO_CART, PRODUCT_VIEW, PURCHASE, prune_dates
from clickflow.operators.reference_sql import STORED, pct


def window_of(width: str, slide: str | None = None, column: str = "event_time") -> Column:
    return F.window(column, width, slide) if slide else F.window(column, width)


def _bounds() -> list[Column]:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def active_users_per_minute(events: DataFrame, width: str = "1 minute") -> DataFrame:
    """Per window: distinct users (empty string included) and events, every delivered row counted."""
    return events.groupBy(window_of(width)).agg(
        F.countDistinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("total_events"),
    ).select(*_bounds(), "active_users", "total_events")


def revenue_per_minute(events: DataFrame, width: str = "1 minute") -> DataFrame:
    """Per window with purchases: revenue, purchase count and mean order value."""
    agg = events.filter(F.col("event_type") == PURCHASE).groupBy(window_of(width)).agg(
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
        F.count(F.lit(1)).alias("purchase_count"),
        F.count("total_amount").alias("_n"),
    )
    return agg.select(*_bounds(), "revenue", "purchase_count",
                      money_mean(F.col("revenue"), F.col("_n")).alias("avg_order_value"))


def event_rate(events: DataFrame, width_seconds: int = 10) -> DataFrame:
    """Per window: events, distinct users and events per second (count / width)."""
    agg = events.groupBy(window_of(f"{width_seconds} seconds")).agg(
        F.count(F.lit(1)).alias("event_count"), F.countDistinct("user_id").alias("unique_users"))
    return agg.select(*_bounds(), "event_count", "unique_users",
                      ratio_half_up(F.col("event_count"), F.lit(width_seconds)).alias("events_per_second"))


def cart_purchase_sessions(events: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Per window holding cart adds or purchases: distinct sessions with each."""
    agg = events.filter(F.col("event_type").isin(ADD_TO_CART, PURCHASE)).groupBy(window_of(width)).agg(
        F.countDistinct(F.when(F.col("event_type") == ADD_TO_CART, F.col("session_id"))).alias("cart_sessions"),
        F.countDistinct(F.when(F.col("event_type") == PURCHASE, F.col("session_id"))).alias("purchase_sessions"),
    )
    return agg.select(*_bounds(), "cart_sessions", "purchase_sessions")


def cart_abandonment(events: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Per window: sessions adding to cart, sessions purchasing, ``100 * (carts - purchases) / carts``.

    One conditional aggregate gives both counts, so the two sides never need
    to be joined; the rate is NULL without carts and negative when a
    purchase lands in a later window than its cart.
    """
    counts = cart_purchase_sessions(events, width)
    return counts.select(
        "window_start", "window_end", F.col("cart_sessions").alias("carts"),
        F.col("purchase_sessions").alias("purchases"),
        percent(F.col("cart_sessions") - F.col("purchase_sessions"), F.col("cart_sessions")).alias("rate"),
    )


def volume_anomalies(events: DataFrame, width: str = "1 minute", low: int = 10,
                     high: int = 10000) -> DataFrame:
    """Windows with rows whose event count is under ``low`` or over ``high``."""
    agg = events.groupBy(window_of(width)).agg(
        F.count(F.lit(1)).alias("event_count"), F.countDistinct("user_id").alias("user_count"))
    kind = F.when(F.col("event_count") < low, "low").when(F.col("event_count") > high, "high")
    return agg.select(*_bounds(), "event_count", "user_count", kind.alias("kind")).filter(
        F.col("kind").isNotNull())


def rank_in_windows(counts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products per window by views, ties by product id (one task per window)."""
    per_window = Window.partitionBy("window_start").orderBy(F.col("views").desc(), F.col("product_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(per_window))
        .filter(F.col("rank") <= k)
        .select("window_start", "rank", "product_id", "views")
    )


def trending_products(events: DataFrame, width: str = "5 minutes", slide: str = "1 minute",
                      k: int = 10) -> DataFrame:
    """Top ``k`` viewed products in each sliding window."""
    counts = (
        events.filter((F.col("event_type") == PRODUCT_VIEW) & F.col("product_id").isNotNull())
        .groupBy(window_of(width, slide), "product_id").agg(F.count(F.lit(1)).alias("views"))
        .select(F.col("window.start").alias("window_start"), "product_id", "views")
    )
    return rank_in_windows(counts, k)


def rank_sorted(counts: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k (top-k first, then a k-row window)."""
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def type_counts(events: DataFrame) -> DataFrame:
    """Rows per event type; NULL or empty types count as ``unknown``."""
    t = F.when(F.col("event_type").isNull() | (F.col("event_type") == ""), F.lit("unknown")).otherwise(
        F.col("event_type"))
    return events.groupBy(t.alias("event_type")).agg(F.count(F.lit(1)).alias("count"))


def running_users(events: DataFrame) -> DataFrame:
    """Distinct user ids that are neither NULL nor empty."""
    return events.filter(F.col("user_id").isNotNull() & (F.col("user_id") != "")).agg(
        F.countDistinct("user_id").alias("users"))


def running_rate(events: DataFrame) -> DataFrame:
    """Events, first and last event time, and events per elapsed second (floored at one)."""
    agg = events.agg(F.count(F.lit(1)).alias("total_events"), F.min("event_time").alias("first_event"),
                     F.max("event_time").alias("last_event"))
    span = F.unix_micros("last_event") - F.unix_micros("first_event")
    return agg.withColumn("events_per_second", per_second(F.col("total_events"), F.coalesce(span, F.lit(0))))


def current_revenue(events: DataFrame, as_of=dt.datetime(2026, 3, 13, 19, 30, 30)) -> DataFrame:
    """Purchase revenue of the one-minute window holding ``as_of`` (0.00 when it has none)."""
    start = F.date_trunc("minute", ts_literal(as_of))
    in_window = (F.col("event_time") >= start) & (F.col("event_time") < start + F.expr("INTERVAL 1 MINUTE"))
    day = dt.date.fromisoformat(str(as_of)[:10])
    return (
        prune_dates(events.filter(in_window & (F.col("event_type") == PURCHASE)), day, day)
        .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
        .select(start.alias("window_start"), "revenue")
    )


def _bucket_sql(width_us: int) -> str:
    return f"make_timestamp(epoch_us(event_time) // {width_us} * {width_us})"


def _bucket_end_sql(width_us: int) -> str:
    return f"make_timestamp(epoch_us(event_time) // {width_us} * {width_us} + {width_us})"


ACTIVE_USERS_PER_MINUTE_SQL = f"""
SELECT {_bucket_sql(60_000_000)} AS window_start, {_bucket_end_sql(60_000_000)} AS window_end,
       count(DISTINCT user_id) AS active_users, count(*) AS total_events
FROM shop_events GROUP BY 1, 2
"""

REVENUE_PER_MINUTE_SQL = f"""
WITH a AS (
  SELECT {_bucket_sql(60_000_000)} AS window_start, {_bucket_end_sql(60_000_000)} AS window_end,
         CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue, count(*) AS purchase_count, count(total_amount) AS n
  FROM shop_events WHERE event_type = 'purchase' GROUP BY 1, 2)
SELECT window_start, window_end, revenue, purchase_count,
       CAST({half_up_sql('revenue', 'n', factor=1, num_scale=2)} AS DECIMAL(12,2)) AS avg_order_value
FROM a
"""

EVENT_RATE_SQL = f"""
SELECT {_bucket_sql(10_000_000)} AS window_start, {_bucket_end_sql(10_000_000)} AS window_end,
       count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
       CAST({half_up_sql('count(*)', '10', factor=1)} AS DECIMAL(12,2)) AS events_per_second
FROM shop_events GROUP BY 1, 2
"""

CART_PURCHASE_SESSIONS_SQL = f"""
SELECT {_bucket_sql(300_000_000)} AS window_start, {_bucket_end_sql(300_000_000)} AS window_end,
       count(DISTINCT session_id) FILTER (WHERE event_type = 'add_to_cart') AS cart_sessions,
       count(DISTINCT session_id) FILTER (WHERE event_type = 'purchase') AS purchase_sessions
FROM shop_events WHERE event_type IN ('add_to_cart', 'purchase') GROUP BY 1, 2
"""

CART_ABANDONMENT_SQL = f"""
WITH {STORED}, a AS (
  SELECT {_bucket_sql(300_000_000)} AS window_start, {_bucket_end_sql(300_000_000)} AS window_end,
         count(DISTINCT session_id) FILTER (WHERE event_type = 'add_to_cart') AS carts,
         count(DISTINCT session_id) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM stored WHERE event_type IN ('add_to_cart', 'purchase') GROUP BY 1, 2)
SELECT window_start, window_end, carts, purchases, {pct('carts - purchases', 'carts')} AS rate FROM a
"""

VOLUME_ANOMALIES_SQL = f"""
WITH a AS (
  SELECT {_bucket_sql(60_000_000)} AS window_start, {_bucket_end_sql(60_000_000)} AS window_end,
         count(*) AS event_count, count(DISTINCT user_id) AS user_count
  FROM shop_events GROUP BY 1, 2)
SELECT *, CASE WHEN event_count < 10 THEN 'low' ELSE 'high' END AS kind
FROM a WHERE event_count < 10 OR event_count > 10000
"""

TRENDING_PRODUCTS_SQL = """
WITH v AS (SELECT product_id, epoch_us(event_time) // 60000000 AS m FROM shop_events
           WHERE event_type = 'product_view' AND product_id IS NOT NULL),
w AS (SELECT make_timestamp((m - k) * 60000000) AS window_start, product_id
      FROM v, range(0, 5) AS r(k)),
c AS (SELECT window_start, product_id, count(*) AS views FROM w GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY views DESC, product_id) AS rank FROM c)
SELECT window_start, CAST(rank AS INTEGER) AS rank, product_id, views FROM r WHERE rank <= 10
"""

RUNNING_TOP_PRODUCTS_SQL = """
WITH c AS (SELECT product_id, product_name, product_category, count(*) AS view_count FROM shop_events
           WHERE event_type = 'product_view' GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY view_count DESC, product_id NULLS FIRST, product_name NULLS FIRST,
                                product_category NULLS FIRST) AS INTEGER) AS rank,
       product_id, product_name, product_category, view_count
FROM c ORDER BY view_count DESC, product_id NULLS FIRST, product_name NULLS FIRST, product_category NULLS FIRST
LIMIT 10
"""

RUNNING_TYPE_COUNTS_SQL = """
SELECT CASE WHEN event_type IS NULL OR event_type = '' THEN 'unknown' ELSE event_type END AS event_type,
       count(*) AS count
FROM shop_events GROUP BY 1
"""

RUNNING_USERS_SQL = """
SELECT count(DISTINCT user_id) AS users FROM shop_events WHERE user_id IS NOT NULL AND user_id <> ''
"""

RUNNING_RATE_SQL = f"""
WITH a AS (SELECT count(*) AS total_events, min(event_time) AS first_event, max(event_time) AS last_event
           FROM shop_events)
SELECT total_events, first_event, last_event,
       CAST({half_up_sql('total_events', 'greatest(coalesce(epoch_us(last_event) - epoch_us(first_event), 0), 1000000)', factor=1_000_000)}
            AS DECIMAL(12,2)) AS events_per_second
FROM a
"""

CURRENT_REVENUE_SQL = """
SELECT TIMESTAMPTZ '2026-03-13 19:30:00+00' AS window_start,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS revenue
FROM shop_events WHERE event_type = 'purchase'
  AND event_time >= TIMESTAMPTZ '2026-03-13 19:30:00+00' AND event_time < TIMESTAMPTZ '2026-03-13 19:31:00+00'
"""
