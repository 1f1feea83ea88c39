"""Orders: purchase lines, cart values, recomputed totals and order checks.

A purchase event carries its items as an array; ``posexplode`` turns it
into lines inside the scan's stage, with no shuffle.  Per-order work groups
by ``order_id`` (one purchase, a handful of lines), so groups stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.config import ensure_checkpoint_dir
from clickflow.functions.numeric import ratio_half_up
from clickflow.operators.events import PURCHASE, SESSION_END, event_date
from clickflow.operators.reference_sql import STORED, pct, utc_date


def order_lines(stored: DataFrame, *keep: str) -> DataFrame:
    """One row per purchased item with ``line_subtotal = round(price * quantity, 2)``; ``keep`` names further columns."""
    return (
        stored.filter(F.col("event_type") == PURCHASE)
        .select("event_id", "order_id", "event_time", *keep, F.posexplode("items").alias("pos", "item"))
        .select(
            "event_id", "order_id",
            (F.col("pos") + 1).cast("int").alias("line_no"),
            F.col("item.product_id").alias("product_id"),
            F.col("item.product_name").alias("product_name"),
            F.col("item.price").alias("price"),
            F.col("item.quantity").alias("quantity"),
            F.round(F.col("item.price") * F.col("item.quantity"), 2).cast("decimal(12,2)")
            .alias("line_subtotal"),
            "event_time", *keep,
        )
    )


ORDER_LINES_SQL = f"""
WITH {STORED}, l AS (
  SELECT event_id, order_id, unnest(range(1, len(items) + 1)) AS line_no, unnest(items) AS item
  FROM stored WHERE event_type = 'purchase' AND items IS NOT NULL)
SELECT event_id, order_id, CAST(line_no AS INTEGER) AS line_no, item.product_id AS product_id,
       item.product_name AS product_name, item.price AS price, item.quantity AS quantity,
       CAST(round(item.price * item.quantity, 2) AS DECIMAL(12,2)) AS line_subtotal
FROM l
"""


def cart_value(lines: DataFrame) -> DataFrame:
    """Per order: ``round(sum(price * quantity), 2)``, number of lines and the sorted items.

    A purchase without an order id is an order of its own, with a NULL ``order_id``.
    """
    item = F.struct("product_id", "price", "quantity")
    lone_purchase = F.when(F.col("order_id").isNull(), F.col("event_id"))
    return lines.groupBy("order_id", lone_purchase.alias("_lone_purchase")).agg(
        F.round(F.sum(F.col("price") * F.col("quantity")), 2).cast("decimal(12,2)").alias("cart_value"),
        F.count(F.lit(1)).alias("line_count"),
        F.sort_array(F.collect_list(item)).alias("items"),
    ).drop("_lone_purchase")


CART_VALUE_SQL = f"""
WITH {STORED}, l AS (
  SELECT order_id, CASE WHEN order_id IS NULL THEN event_id END AS lone_purchase, unnest(items) AS item FROM stored
  WHERE event_type = 'purchase' AND items IS NOT NULL)
SELECT order_id, CAST(round(sum(item.price * item.quantity), 2) AS DECIMAL(12,2)) AS cart_value,
       count(*) AS line_count,
       list_sort(list({{'product_id': item.product_id, 'price': item.price, 'quantity': item.quantity}})) AS items
FROM l GROUP BY order_id, lone_purchase
"""


def price_orders(stored: DataFrame, tax_rate: str = "0.08", free_from: str = "50.00",
                 fee: str = "10.00") -> DataFrame:
    """Recompute tax, shipping and total from each purchase's subtotal.

    Tax is ``round(cart * tax_rate, 2)`` half-up; shipping is ``fee`` when
    the cart is under ``free_from``, else 0.00.  ``discount_applied`` does not
    enter the arithmetic.
    """
    cart = F.col("subtotal")
    tax = F.round(cart * F.lit(tax_rate).cast("decimal(4,3)"), 2).cast("decimal(10,2)")
    shipping = F.when(cart.isNull(), None).when(
        cart < F.lit(free_from).cast("decimal(10,2)"), F.lit(fee).cast("decimal(10,2)")
    ).otherwise(F.lit("0.00").cast("decimal(10,2)"))
    return (
        stored.filter(F.col("event_type") == PURCHASE)
        .select("event_id", "order_id", cart.alias("cart"), tax.alias("tax"),
                shipping.alias("shipping"), "total_amount")
        .withColumn("total", (F.col("cart") + F.col("tax") + F.col("shipping")).cast("decimal(12,2)"))
        .withColumn("total_matches", F.col("total") == F.col("total_amount"))
        .drop("total_amount")
    )


PRICE_ORDERS_SQL = f"""
WITH {STORED}, p AS (
  SELECT event_id, order_id, subtotal AS cart,
         CAST(round(subtotal * 0.08, 2) AS DECIMAL(10,2)) AS tax,
         CASE WHEN subtotal IS NULL THEN NULL WHEN subtotal < 50 THEN CAST(10 AS DECIMAL(10,2))
              ELSE CAST(0 AS DECIMAL(10,2)) END AS shipping, total_amount
  FROM stored WHERE event_type = 'purchase')
SELECT event_id, order_id, cart, tax, shipping, CAST(cart + tax + shipping AS DECIMAL(12,2)) AS total,
       CAST(cart + tax + shipping AS DECIMAL(12,2)) = total_amount AS total_matches
FROM p
"""


def order_reconciliation(stored: DataFrame) -> DataFrame:
    """Check items, subtotal, total and the session-end order value against each other.

    The session-end side is one value per session (the latest
    ``purchase_completed`` end), joined on ``session_id``; both sides are
    keyed by session, so the join cannot multiply purchase rows.
    """
    purchases = stored.filter(F.col("event_type") == PURCHASE)
    items_total = F.aggregate(
        F.col("items"), F.lit(0).cast("decimal(20,2)"), lambda acc, x: (acc + F.coalesce(x["subtotal"], F.lit(0))).cast("decimal(20,2)"),
    )
    # NULL item subtotals are skipped; with none present the total is NULL.
    any_sub = F.exists(F.col("items"), lambda x: x["subtotal"].isNotNull())
    items_total = F.when(any_sub, items_total).cast("decimal(12,2)")
    ends = (
        stored.filter((F.col("event_type") == SESSION_END) & (F.col("reason") == "purchase_completed"))
        .groupBy("session_id")
        .agg(F.max_by("order_value", F.struct("event_time", "order_value")).alias("end_value"))
    )
    checked = purchases.select(
        "event_id", "order_id", "session_id", "subtotal", "tax", "shipping", "total_amount",
        items_total.alias("items_total"),
    )
    return (
        checked.join(ends, "session_id", "left")
        .select(
            "event_id", "order_id", "items_total",
            (F.col("items_total") == F.col("subtotal")).alias("items_match"),
            ((F.col("subtotal") + F.col("tax") + F.col("shipping")) == F.col("total_amount"))
            .alias("total_match"),
            F.col("end_value").cast("decimal(10,2)").alias("end_value"),
            (F.col("end_value") == F.col("total_amount")).alias("end_match"),
        )
    )


ORDER_RECONCILIATION_SQL = f"""
WITH {STORED},
e AS (SELECT session_id, arg_max_null(order_value, (event_time, order_value)) AS end_value FROM stored
      WHERE event_type = 'session_end' AND reason = 'purchase_completed' GROUP BY 1),
p AS (SELECT event_id, order_id, session_id, subtotal, tax, shipping, total_amount,
             CASE WHEN len(items) > 0 THEN CAST(list_sum([x.subtotal FOR x IN items]) AS DECIMAL(12,2)) END AS items_total
      FROM stored WHERE event_type = 'purchase')
SELECT p.event_id, p.order_id, p.items_total, p.items_total = p.subtotal AS items_match,
       p.subtotal + p.tax + p.shipping = p.total_amount AS total_match,
       e.end_value, e.end_value = p.total_amount AS end_match
FROM p LEFT JOIN e ON p.session_id = e.session_id
"""


def category_revenue_daily(stored: DataFrame, products: DataFrame) -> DataFrame:
    """Per purchase date and catalogue category: orders, units and revenue from lines.

    Each line's revenue is ``price * quantity`` rounded half-up to cents;
    products missing from the catalogue fall under ``Unknown``.
    """
    lines = order_lines(stored).withColumn("event_date", event_date())
    cat = products.select(F.col("product_id").alias("_pid"), F.col("category").alias("_cat"))
    return (
        lines.join(cat, F.col("product_id") == F.col("_pid"), "left")
        .withColumn("category", F.coalesce(F.col("_cat"), F.lit("Unknown")))
        .groupBy("event_date", "category")
        .agg(
            F.countDistinct("event_id").alias("orders"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
            F.coalesce(F.sum("line_subtotal"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        )
    )


CATEGORY_REVENUE_DAILY_SQL = f"""
WITH {STORED}, l AS (
  SELECT event_id, {utc_date()} AS event_date, unnest(items) AS item FROM stored
  WHERE event_type = 'purchase' AND items IS NOT NULL)
SELECT l.event_date, coalesce(c.category, 'Unknown') AS category, count(DISTINCT l.event_id) AS orders,
       CAST(coalesce(sum(item.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(round(item.price * item.quantity, 2)), 0) AS DECIMAL(20,2)) AS revenue
FROM l LEFT JOIN catalog_products c ON l.item.product_id = c.product_id
GROUP BY 1, 2
"""


def payment_method_mix(stored: DataFrame) -> DataFrame:
    """Per day and payment method: orders, revenue, share of the day's revenue, discounted orders."""
    daily = (
        stored.filter(F.col("event_type") == PURCHASE)
        .groupBy(event_date().alias("event_date"), "payment_method")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
            F.count_if(F.col("discount_applied")).cast("long").alias("discounted"),
        )
    )
    day_total = F.sum("revenue").over(Window.partitionBy("event_date"))
    return daily.select(
        "event_date", "payment_method", "orders", "revenue",
        F.when(day_total != 0, percent_money(F.col("revenue"), day_total)).alias("revenue_share"),
        "discounted",
    )


def percent_money(part, whole):
    """``100 * part / whole`` for money amounts with two places, rounded half-up."""
    return ratio_half_up((part * 100).cast("decimal(38,0)"), (whole * 100).cast("decimal(38,0)"), factor=100)


PAYMENT_METHOD_MIX_SQL = f"""
WITH {STORED}, d AS (
  SELECT {utc_date()} AS event_date, payment_method, count(*) AS orders,
         CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS revenue,
         count(*) FILTER (WHERE discount_applied) AS discounted
  FROM stored WHERE event_type = 'purchase' GROUP BY 1, 2),
t AS (SELECT *, sum(revenue) OVER (PARTITION BY event_date) AS day_rev FROM d)
SELECT event_date, payment_method, orders, revenue,
       CASE WHEN day_rev = 0 THEN NULL ELSE {pct('revenue * 100', 'day_rev * 100')} END AS revenue_share,
       discounted
FROM t
"""


def co_purchased_products(stored: DataFrame) -> DataFrame:
    """Pairs of products bought in the same order, with order counts and support.

    Orders are first reduced to their distinct product sets and counted per
    set, so identical baskets are combined before any pair is formed.  Pairs
    come from each basket's own (short) product list, never from joining
    orders with each other, and are summed with map-side combining.  Support
    is the pair's order count over all orders with items; the single-row
    total enters as a scalar subquery (one value computed once).  The basket
    counts feed three branches, so they are checkpointed once to the shared
    checkpoint folder instead of being recomputed from the events.
    """
    orders = (
        stored.filter((F.col("event_type") == PURCHASE) & (F.size("items") > 0))
        .select(F.array_sort(F.array_distinct(F.filter(
            F.transform("items", lambda x: x["product_id"]), lambda p: p.isNotNull()))).alias("basket"))
    )
    ensure_checkpoint_dir(stored.sparkSession)
    baskets = orders.groupBy("basket").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = baskets.agg(F.sum("n"))
    singles = (
        baskets.select(F.explode("basket").alias("product_id"), "n")
        .groupBy("product_id").agg(F.sum("n").alias("orders_one"))
    )
    pairs = (  # the first product, then those after it, so that no row holds all pairs of a basket
        baskets.filter(F.size("basket") >= 2)
        .select(F.posexplode("basket").alias("at", "product_a"), "basket", "n")
        .select("product_a", F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("product_b"), "n")
        .groupBy("product_a", "product_b")
        .agg(F.sum("n").alias("orders"))
    )
    a = singles.select(F.col("product_id").alias("product_a"), F.col("orders_one").alias("orders_a"))
    b = singles.select(F.col("product_id").alias("product_b"), F.col("orders_one").alias("orders_b"))
    return (
        pairs.join(a, "product_a").join(b, "product_b")
        .select(
            "product_a", "product_b", F.col("orders").cast("long").alias("orders"),
            (F.col("orders") / total.scalar()).cast("double").alias("support"),
            F.col("orders_a").cast("long").alias("orders_a"),
            F.col("orders_b").cast("long").alias("orders_b"),
        )
    )


CO_PURCHASED_PRODUCTS_SQL = f"""
WITH {STORED},
o AS (SELECT event_id, list_distinct(list_filter([x.product_id FOR x IN items], lambda p: p IS NOT NULL)) AS basket
      FROM stored WHERE event_type = 'purchase' AND len(items) > 0),
n AS (SELECT count(*) AS all_orders FROM o),
s AS (SELECT event_id, unnest(basket) AS product_id FROM o),
one AS (SELECT product_id, count(*) AS c FROM s GROUP BY 1),
pr AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
       FROM s a JOIN s b ON a.event_id = b.event_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT pr.product_a, pr.product_b, pr.orders, CAST(pr.orders AS DOUBLE) / n.all_orders AS support,
       oa.c AS orders_a, ob.c AS orders_b
FROM pr, n, one oa, one ob WHERE oa.product_id = pr.product_a AND ob.product_id = pr.product_b
"""


def basket_size_distribution(stored: DataFrame) -> DataFrame:
    """Per purchase date and basket size (distinct products in the order): orders, units, share of the day.

    Sizes are counted inside each purchase's own item list; the day's share
    is taken over the aggregated (date, size) rows, a handful per day.
    """
    baskets = (
        stored.filter((F.col("event_type") == PURCHASE) & (F.size("items") > 0))
        .select(
            event_date().alias("event_date"),
            F.size(F.array_distinct(F.filter(F.transform("items", lambda x: x["product_id"]),
                                             lambda p: p.isNotNull()))).alias("distinct_products"),
            F.aggregate("items", F.lit(0).cast("long"),
                        lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0)).cast("long")).alias("units"),
        )
    )
    sizes = baskets.groupBy("event_date", "distinct_products").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").cast("long").alias("units"))
    day_orders = F.sum("orders").over(Window.partitionBy("event_date"))
    return sizes.withColumn("share_of_day", ratio_half_up(F.col("orders"), day_orders, factor=100))


BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {STORED}, b AS (
  SELECT {utc_date()} AS event_date,
         CAST(len(list_distinct(list_filter([x.product_id FOR x IN items], lambda p: p IS NOT NULL))) AS INTEGER)
           AS distinct_products,
         CAST(list_sum([coalesce(x.quantity, 0) FOR x IN items]) AS BIGINT) AS units
  FROM stored WHERE event_type = 'purchase' AND len(items) > 0),
s AS (SELECT event_date, distinct_products, count(*) AS orders, CAST(sum(units) AS BIGINT) AS units
      FROM b GROUP BY 1, 2)
SELECT *, {pct('orders', 'sum(orders) OVER (PARTITION BY event_date)')} AS share_of_day FROM s
"""


def product_affinity_lift(stored: DataFrame) -> DataFrame:
    """Co-purchased pairs with their lift: how much more often the two are bought together
    than if the products were bought independently (``support / (support_a * support_b)``)."""
    pairs = co_purchased_products(stored)
    all_orders = F.col("orders") / F.col("support")
    return pairs.select(
        "product_a", "product_b", "orders", "support",
        (F.col("orders") * all_orders / (F.col("orders_a") * F.col("orders_b"))).cast("double").alias("lift"),
    )


PRODUCT_AFFINITY_LIFT_SQL = CO_PURCHASED_PRODUCTS_SQL.replace(
    "SELECT pr.product_a, pr.product_b, pr.orders, CAST(pr.orders AS DOUBLE) / n.all_orders AS support,\n"
    "       oa.c AS orders_a, ob.c AS orders_b",
    "SELECT pr.product_a, pr.product_b, pr.orders, CAST(pr.orders AS DOUBLE) / n.all_orders AS support,\n"
    "       CAST(pr.orders AS DOUBLE) * n.all_orders / (CAST(oa.c AS DOUBLE) * ob.c) AS lift",
)
