"""Data-quality reports: repeated loads, late arrivals, dangling references, price drift.

These reports watch the loading process itself, so ``duplicate_event_report``
reads the raw history (every delivered copy); the others run on stored
events like the business reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.numeric import percent
from clickflow.operators.events import ADD_TO_CART, PRODUCT_VIEW, PURCHASE, event_date
from clickflow.operators.reference_sql import STORED, pct, utc_date


def row_fingerprint(df: DataFrame, exclude: tuple[str, ...] = ()) -> F.Column:
    """A 128-bit fingerprint of a row's values (two independent 64-bit hashes).

    Each column is hashed together with its NULL flag, so a value moving
    from one column into a NULL neighbour changes the fingerprint.  Nested
    columns are hashed as JSON that spells out their NULL fields.
    """
    parts = []
    for name, kind in df.dtypes:
        if name in exclude:
            continue
        nested = kind.startswith(("struct", "array", "map"))
        value = F.to_json(F.col(name), {"ignoreNullFields": "false"}) if nested else F.col(name)
        parts += [value, F.col(name).isNull()]
    return F.struct(F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit("salt"), *parts).alias("h2"))


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Event ids loaded more than once: copies, distinct payloads, first and last load time.

    Copies are compared by a 128-bit fingerprint of every column except
    ``ingested_at`` instead of shuffling whole rows: one narrow shuffle of
    (event_id, fingerprint, ingested_at) answers the report.
    """
    fp = row_fingerprint(events, exclude=("ingested_at",))
    return (
        events.select("event_id", fp.alias("_fp"), "ingested_at")
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("_fp").alias("distinct_payloads"),
            F.min("ingested_at").alias("first_ingested"),
            F.max("ingested_at").alias("last_ingested"),
        )
        .filter(F.col("copies") > 1)
    )


DUPLICATE_EVENT_REPORT_SQL = """
SELECT event_id, count(*) AS copies, count(DISTINCT (event_id, event_time, event_type, session_id, user_id,
       user_name, user_segment, device, location, landing_page, referrer, query, results_count, product_id,
       product_name, product_price, product_category, product_rating, time_on_page_seconds, quantity,
       cart_value, items_count, estimated_tax, shipping_method, order_id, subtotal, tax, shipping,
       total_amount, payment_method, discount_applied, items, reason, session_duration_seconds,
       pages_viewed, items_in_cart, abandonment_stage, order_value)) AS distinct_payloads,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM shop_events GROUP BY event_id HAVING count(*) > 1
"""


def late_arrival_report(stored: DataFrame, late_seconds: int = 4200, day_seconds: int = 86400) -> DataFrame:
    """Per event date: events, late arrivals (over 70 minutes, over a day), early stamps, max delay."""
    delay = F.call_function(
        "div", F.unix_micros("ingested_at") - F.unix_micros("event_time"), F.lit(1_000_000))
    return (
        stored.select(event_date().alias("event_date"), delay.alias("d"))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("d") > late_seconds).cast("long").alias("late_70m"),
            F.count_if(F.col("d") > day_seconds).cast("long").alias("late_1d"),
            F.count_if(F.col("d") < 0).cast("long").alias("ahead"),
            F.max("d").cast("long").alias("max_delay_seconds"),
        )
    )


LATE_ARRIVAL_REPORT_SQL = f"""
WITH {STORED}, d AS (
  SELECT {utc_date()} AS event_date,
         CAST(trunc((epoch_us(ingested_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS d FROM stored)
SELECT event_date, count(*) AS events, count(*) FILTER (WHERE d > 4200) AS late_70m,
       count(*) FILTER (WHERE d > 86400) AS late_1d, count(*) FILTER (WHERE d < 0) AS ahead,
       max(d) AS max_delay_seconds
FROM d GROUP BY 1
"""


def restated_daily_figures(stored: DataFrame, report_hour: int = 2) -> DataFrame:
    """Per event date: the figures known at ``report_hour`` (UTC) of the next day beside those known now."""
    drawn = F.date_add(event_date(), 1).cast("timestamp") + F.make_dt_interval(hours=F.lit(report_hour))
    in_time = F.coalesce(F.col("ingested_at") <= drawn, F.lit(False))
    bought = F.col("event_type") == PURCHASE
    revenue = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("total_amount"))), F.lit(0)).cast("decimal(20,2)")
    figures = stored.withColumns({"_in_time": in_time, "_bought": bought}).groupBy(event_date().alias("event_date")).agg(
        F.count_if("_in_time").alias("reported_events"), F.count(F.lit(1)).alias("final_events"),
        F.count_if(F.col("_in_time") & F.col("_bought")).alias("reported_purchases"),
        F.count_if("_bought").alias("final_purchases"),
        revenue(F.col("_in_time") & F.col("_bought")).alias("reported_revenue"),
        revenue(F.col("_bought")).alias("final_revenue"))
    cents = lambda money: (money * 100).cast("decimal(38,0)")
    reported, final = cents(F.col("reported_revenue")), cents(F.col("final_revenue"))
    return figures.withColumn("revenue_change", percent(final - reported, reported))


RESTATED_DAILY_FIGURES_SQL = f"""
WITH {STORED}, e AS (
  SELECT {utc_date()} AS event_date, event_type = 'purchase' AS bought, total_amount,
         timezone('UTC', ingested_at) <= {utc_date()} + INTERVAL 26 HOUR AS in_time FROM stored),
f AS (
  SELECT event_date, count(*) FILTER (WHERE in_time) AS reported_events, count(*) AS final_events,
         count(*) FILTER (WHERE in_time AND bought) AS reported_purchases, count(*) FILTER (WHERE bought) AS final_purchases,
         CAST(coalesce(sum(total_amount) FILTER (WHERE in_time AND bought), 0) AS DECIMAL(20,2)) AS reported_revenue,
         CAST(coalesce(sum(total_amount) FILTER (WHERE bought), 0) AS DECIMAL(20,2)) AS final_revenue
  FROM e GROUP BY 1)
SELECT *, {pct('100 * (final_revenue - reported_revenue)', '100 * reported_revenue')} AS revenue_change FROM f
"""


def orphan_references(stored: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """User and product ids on events that the profile or catalogue tables do not know.

    References are aggregated per id first, so the anti joins see one row
    per referenced id rather than one per event.
    """
    def refs(kind: str, column: str, keep) -> DataFrame:
        return (
            stored.filter(keep)
            .groupBy(F.col(column).alias("ref_id"))
            .agg(F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_seen"),
                 F.max("event_time").alias("last_seen"))
            .withColumn("kind", F.lit(kind))
        )

    user_refs = refs("user", "user_id", F.col("user_id").isNotNull() & (F.col("user_id") != ""))
    product_refs = refs("product", "product_id", F.col("product_id").isNotNull())
    known_users = users.select(F.col("user_id").alias("ref_id"))
    known_products = products.select(F.col("product_id").alias("ref_id"))
    return (
        user_refs.join(known_users, "ref_id", "left_anti")
        .unionByName(product_refs.join(known_products, "ref_id", "left_anti"))
        .select("kind", "ref_id", "events", "first_seen", "last_seen")
    )


ORPHAN_REFERENCES_SQL = f"""
WITH {STORED}
SELECT 'user' AS kind, user_id AS ref_id, count(*) AS events, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM stored WHERE user_id IS NOT NULL AND user_id <> '' AND user_id NOT IN (SELECT user_id FROM shop_users)
GROUP BY 2
UNION ALL
SELECT 'product', product_id, count(*), min(event_time), max(event_time)
FROM stored WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM catalog_products)
GROUP BY 2
"""


def product_price_drift(stored: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalogue product: shown prices on views and cart adds against the catalogue price.

    Events are first reduced to (product, shown price) counts - a product
    has few distinct prices - and only those rows meet the catalogue.
    """
    shown = (
        stored.filter(F.col("event_type").isin(PRODUCT_VIEW, ADD_TO_CART)
                      & F.col("product_id").isNotNull() & F.col("product_price").isNotNull())
        .groupBy("product_id", "product_price").agg(F.count(F.lit(1)).alias("n"))
    )
    cat = products.select("product_id", F.col("price").alias("catalog_price"))
    return (
        shown.join(cat, "product_id")
        .groupBy("product_id")
        .agg(
            F.sum("n").cast("long").alias("events"),
            F.sum(F.when(F.col("product_price") != F.col("catalog_price"), F.col("n")).otherwise(0))
            .cast("long").alias("off_price"),
            F.min("product_price").alias("min_shown"),
            F.max("product_price").alias("max_shown"),
            F.first("catalog_price").alias("catalog_price"),
        )
    )


PRODUCT_PRICE_DRIFT_SQL = f"""
WITH {STORED}
SELECT s.product_id, count(*) AS events, count(*) FILTER (WHERE s.product_price <> c.price) AS off_price,
       min(s.product_price) AS min_shown, max(s.product_price) AS max_shown, any_value(c.price) AS catalog_price
FROM stored s JOIN catalog_products c ON s.product_id = c.product_id
WHERE s.event_type IN ('product_view', 'add_to_cart') AND s.product_price IS NOT NULL
GROUP BY 1
"""
