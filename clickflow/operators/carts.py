"""Carts that users left behind, for reminder mails."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.events import ADD_TO_CART, PURCHASE
from clickflow.operators.reference_sql import STORED

REMOVE_FROM_CART = "remove_from_cart"


def abandoned_cart_reminders(stored: DataFrame, users: DataFrame) -> DataFrame:
    """Users whose latest cart still holds products, who bought nothing since, and who have a mail address.

    A product put into the cart stays there until it is removed later in the
    same session.  The cart is that of the session with the latest addition.
    Removals and purchases are reduced to their latest times before any join.
    """
    known = stored.filter(F.col("user_id") != "").select(
        "event_type", "event_time", "user_id", "session_id", "product_id", "product_price", "quantity")
    place = ["user_id", "session_id", "product_id"]
    removed = known.filter(F.col("event_type") == REMOVE_FROM_CART).groupBy(*place).agg(F.max("event_time").alias("removed"))
    lines = known.filter(F.col("event_type") == ADD_TO_CART).join(removed, place, "left").filter(
        F.col("removed").isNull() | (F.col("removed") <= F.col("event_time")))
    value = F.coalesce((F.col("product_price") * F.col("quantity")).cast("decimal(20,2)"), F.lit(0))
    carts = lines.groupBy("user_id", "session_id").agg(
        F.max("event_time").alias("last_added"), F.sum(value).cast("decimal(20,2)").alias("cart_value"),
        F.array_sort(F.collect_set("product_id")).alias("products"))
    latest = carts.groupBy("user_id").agg(
        F.max(F.struct("last_added", "session_id", "cart_value", "products")).alias("cart")).select("user_id", "cart.*")
    bought = known.filter(F.col("event_type") == PURCHASE).groupBy("user_id").agg(F.max("event_time").alias("bought"))
    mail = users.select("user_id", F.lower(F.regexp_replace("email", r"^\s+|\s+$", "")).alias("email")).filter("email <> ''")
    return (
        latest.join(bought, "user_id", "left").filter(F.col("bought").isNull() | (F.col("bought") < F.col("last_added")))
        .join(mail, "user_id").select("user_id", "email", "session_id", "last_added", "cart_value", "products")
    )


ABANDONED_CART_REMINDERS_SQL = rf"""
WITH {STORED},
lines AS (SELECT * FROM stored a WHERE event_type = 'add_to_cart' AND user_id <> '' AND NOT EXISTS (
    SELECT 1 FROM stored r WHERE r.event_type = 'remove_from_cart' AND r.user_id = a.user_id AND r.session_id = a.session_id
      AND r.product_id = a.product_id AND r.event_time > a.event_time)),
latest AS (SELECT user_id, session_id, event_time FROM lines
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, session_id DESC) = 1)
SELECT l.user_id, lower(regexp_replace(any_value(u.email), '^\s+|\s+$', '', 'g')) AS email, l.session_id,
       max(l.event_time) AS last_added, CAST(sum(coalesce(l.product_price * l.quantity, 0)) AS DECIMAL(20,2)) AS cart_value,
       coalesce(list_sort(list(DISTINCT l.product_id) FILTER (l.product_id IS NOT NULL)), []) AS products
FROM lines l JOIN latest t ON l.user_id = t.user_id AND l.session_id = t.session_id JOIN shop_users u ON u.user_id = l.user_id
WHERE trim(regexp_replace(u.email, '\s', '', 'g')) <> '' AND NOT EXISTS (
    SELECT 1 FROM stored p WHERE p.event_type = 'purchase' AND p.user_id = l.user_id AND p.event_time >= t.event_time)
GROUP BY l.user_id, l.session_id
"""
