"""Quality checks on the event history, run before reports use it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.operators.messages import LENGTH_LIMITS

EVENT_TYPES = ("session_start", "search", "product_view", "add_to_cart", "remove_from_cart", "checkout_start", "purchase", "session_end")
DEVICES = ("mobile", "desktop", "tablet")
SEGMENTS = ("high_value", "medium_value", "low_value", "new_user")


def _row_checks(columns: list[str]) -> dict[str, tuple[Column, Column]]:
    """Per check that needs one row only: the rows it applies to, and whether such a row fails."""
    everything = F.lit(True)
    texts = [(F.col("location")[name] if name in ("city", "country") else F.col(name), limit)
             for name, limit in LENGTH_LIMITS.items() if name in (*columns, "city", "country")]
    sums = [F.col(name) for name in ("subtotal", "tax", "shipping", "total_amount")]
    return {
        "event_type_known": (everything, ~F.col("event_type").isin(*EVENT_TYPES)),
        "device_known": (F.col("device").isNotNull(), ~F.col("device").isin(*DEVICES)),
        "segment_known": (F.col("user_segment").isNotNull(), ~F.col("user_segment").isin(*SEGMENTS)),
        "text_fits": (everything, F.greatest(F.lit(False), *[F.char_length(text) > limit for text, limit in texts])),
        "order_total": (F.concat(*[value.cast("string") for value in sums]).isNotNull(), sums[0] + sums[1] + sums[2] != sums[3]),
        "not_ahead": (everything, F.col("event_time") > F.col("ingested_at")),
    }


def failing_rows(events: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Per check and event id, the number of ``rows`` that break the check.

    Only failing rows are shuffled, but for the search for repeated ids, which
    counts per id before its shuffle.
    """
    names = [F.when(applies & fails, F.lit(name)) for name, (applies, fails) in _row_checks(events.columns).items()]
    by_row = events.select(F.explode(F.array_compact(F.array(*names))).alias("check_name"), "event_id")

    def unknown(name: str, column: str, known: DataFrame) -> DataFrame:
        return events.filter(F.col(column) != "" if column == "user_id" else F.col(column).isNotNull()).select(
            "event_id", column).join(known.select(column), column, "left_anti").select(F.lit(name).alias("check_name"), "event_id")

    rest = by_row.union(unknown("user_known", "user_id", users)).union(unknown("product_known", "product_id", products))
    count = F.count(F.lit(1)).alias("rows")
    repeated = events.groupBy("event_id").agg(count).filter("rows > 1").select(F.lit("event_id_once").alias("check_name"), "event_id", "rows")
    return rest.groupBy("check_name", "event_id").agg(count).union(repeated)


def data_quality_report(events: DataFrame, failures: DataFrame) -> DataFrame:
    """Per check, the rows it applies to and those that fail; ``failures`` are the (stored) ``failing_rows``."""
    applies = {name: rows for name, (rows, _) in _row_checks(events.columns).items()} | {
        "event_id_once": F.lit(True), "user_known": F.col("user_id") != "", "product_known": F.col("product_id").isNotNull()}
    tested = events.agg(*[F.count_if(rows).alias(name) for name, rows in applies.items()]).unpivot(
        [], list(applies), "check_name", "tested")
    failed = failures.groupBy("check_name").agg(F.sum("rows").alias("failed"))
    return tested.join(failed, "check_name", "left").select("check_name", "tested", F.coalesce("failed", F.lit(0)).cast("long").alias("failed"))


DATA_QUALITY_REPORT_SQL = """
WITH e AS (SELECT *, count(*) OVER (PARTITION BY event_id) AS copies FROM shop_events)
SELECT 'event_id_once' AS check_name, count(*) AS tested, count(*) FILTER (copies > 1) AS failed FROM e
UNION ALL SELECT 'event_type_known', count(*), count(*) FILTER (event_type NOT IN ('session_start', 'search', 'product_view',
  'add_to_cart', 'remove_from_cart', 'checkout_start', 'purchase', 'session_end')) FROM e
UNION ALL SELECT 'device_known', count(device), count(*) FILTER (device NOT IN ('mobile', 'desktop', 'tablet')) FROM e
UNION ALL SELECT 'segment_known', count(user_segment),
  count(*) FILTER (user_segment NOT IN ('high_value', 'medium_value', 'low_value', 'new_user')) FROM e
UNION ALL SELECT 'text_fits', count(*), count(*) FILTER (length(device) > 20 OR length(session_id) > 100 OR length(user_name) > 100
  OR length(location.city) > 100 OR length(location.country) > 100 OR length(product_name) > 200 OR length(event_id) > 50
  OR length(event_type) > 50 OR length(user_id) > 50 OR length(user_segment) > 50 OR length(product_id) > 50
  OR length(product_category) > 50 OR length(order_id) > 50 OR length(payment_method) > 50 OR length(reason) > 50) FROM e
UNION ALL SELECT 'order_total', count(subtotal + tax + shipping + total_amount),
  count(*) FILTER (subtotal + tax + shipping <> total_amount) FROM e
UNION ALL SELECT 'user_known', count(*), count(*) FILTER (user_id NOT IN (SELECT user_id FROM shop_users)) FROM e WHERE user_id <> ''
UNION ALL SELECT 'product_known', count(*), count(*) FILTER (product_id NOT IN (SELECT product_id FROM catalog_products))
  FROM e WHERE product_id IS NOT NULL
UNION ALL SELECT 'not_ahead', count(*), count(*) FILTER (event_time > ingested_at) FROM e
"""
