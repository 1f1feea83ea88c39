"""Event-level operators: the stored view of the history, filters and projections.

The history holds one row per delivery, so an event can appear more than
once (retries, redeliveries, replays).  ``stored_events`` keeps the first
write of each ``event_id`` - the earliest ``ingested_at`` - which is what the
event table holds after a load that skips known ids.  Every report runs on
that view.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.joins import sent_if_small
from clickflow.functions.time import ts_literal

# Event type names as the shop emits them.  Matching is exact: a differently
# cased name is a different type.
SESSION_START = "session_start"
SEARCH = "search"
PRODUCT_VIEW = "product_view"
ADD_TO_CART = "add_to_cart"
REMOVE_FROM_CART = "remove_from_cart"
CHECKOUT_START = "checkout_start"
PURCHASE = "purchase"
SESSION_END = "session_end"


def first_write_order():
    """Sort order that picks the stored copy of an event among its deliveries."""
    return [F.col(c).asc_nulls_last() for c in TIE_BREAK]


# Which copy of an event is stored: earliest load first, then the most
# complete and smallest values among copies loaded at the same instant.
TIE_BREAK = ("ingested_at", "device", "product_id", "session_duration_seconds", "user_id")


def stored_events(events: DataFrame, whole_rows: bool = False) -> DataFrame:
    """One row per ``event_id``: the copy with the earliest ``ingested_at``.

    Shuffles once on ``event_id`` (uniformly spread, so no hot key); a
    ``row_number() = 1`` filter lets Spark cut each group before the shuffle
    where copies meet in one input split.  Only the columns used downstream
    are carried through the shuffle.  Copies tied on ``ingested_at`` are
    usually equal; when they are not, the more complete copy wins (non-NULL
    device, product and duration first), then the smaller values, so the
    choice depends on those columns.  With ``whole_rows`` a hash of all
    columns settles what is left, so the choice never depends on file order;
    that reads every column, so it suits writing the stored table once.
    """
    rest = [F.xxhash64(F.to_json(F.struct(*events.columns), {"ignoreNullFields": "false"}))] if whole_rows else []
    first = Window.partitionBy("event_id").orderBy(*first_write_order(), *rest)
    return (
        events.withColumn("_copy_no", F.row_number().over(first))
        .filter(F.col("_copy_no") == 1)
        .drop("_copy_no")
    )


def stored_events_where(events: DataFrame, wanted: Column) -> DataFrame:
    """The stored events for which ``wanted`` holds, without de-duplicating the whole history.

    Only events with some copy that fits are looked at, with all their
    copies, as the first one decides.  A day's ids are few next to the
    history, so they are sent to it; more ids than that shuffle both.
    """
    ids = sent_if_small(events.filter(wanted).select("event_id").distinct())
    return stored_events(events.join(ids, "event_id", "left_semi")).filter(wanted)


def in_dates(first: dt.date, last: dt.date | None = None) -> Column:
    """Whether an event lies between two UTC dates, both included; as a time range, which skips row groups."""
    since = F.col("event_time") >= F.lit(first).cast("timestamp")
    return since if last is None else since & (F.col("event_time") < F.date_add(F.lit(last), 1).cast("timestamp"))


def is_type(*types: str) -> Column:
    """True for rows whose ``event_type`` is one of ``types`` (exact match)."""
    return F.col("event_type").isin(*types)


def count_type(event_type: str) -> Column:
    """Count of rows of one event type; 0 on non-empty input, NULL on empty input."""
    return F.sum(F.when(F.col("event_type") == event_type, 1).otherwise(0)).cast("long")


def count_if_type(event_type: str) -> Column:
    """Count of rows of one event type; 0 also on empty input."""
    return F.count_if(F.col("event_type") == event_type).cast("long")


def event_date(column: str = "event_time") -> Column:
    """UTC calendar date of a timestamp (the session time zone is UTC)."""
    return F.to_date(F.col(column))


def filter_event_type(events: DataFrame, *types: str) -> DataFrame:
    """Keep the given event types."""
    return events.filter(is_type(*types))


def filter_recent(events: DataFrame, as_of, span: str = "5 minutes",
                  column: str = "event_time") -> DataFrame:
    """Keep events with ``as_of - span <= time <= as_of`` (both ends included)."""
    end = ts_literal(as_of)
    start = end - F.expr(f"INTERVAL {span}")
    kept = events.filter(F.col(column).between(start, end))
    if column != "event_time" or "event_date" not in events.columns:
        return kept
    # Both bounds are constant expressions, folded before partition pruning.
    return kept.filter(F.col("event_date").between(F.to_date(start), F.to_date(end)))


def filter_dates(events: DataFrame, start, end=None, column: str = "event_time") -> DataFrame:
    """Keep events dated ``start`` or later, or (with ``end``) between the two dates, both included.

    The dates become a timestamp range, so on a table without copies the
    predicate reaches the Parquet scan and skips row groups by their
    min/max statistics.
    """
    lo = F.lit(start).cast("date").cast("timestamp")
    if end is None:
        kept = events.filter(F.col(column) >= lo)
    else:
        hi = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp")
        kept = events.filter((F.col(column) >= lo) & (F.col(column) < hi))
    return prune_dates(kept, start, end) if column == "event_time" else kept


def prune_dates(events: DataFrame, start, end=None) -> DataFrame:
    """Also filter on ``event_date`` when the input has it (a date-partitioned event
    table), so whole partitions outside the dates are never listed or read."""
    if "event_date" not in events.columns:
        return events
    d = F.col("event_date")
    keep = d >= F.lit(start).cast("date")
    if end is not None:
        keep = keep & (d <= F.lit(end).cast("date"))
    return events.filter(keep)


def filter_present(events: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is NULL or, for strings, empty."""
    c = F.col(column)
    return events.filter(c.isNotNull() & (c.cast("string") != ""))


def fill_defaults(events: DataFrame) -> DataFrame:
    """Live-consumer defaults: type ``unknown``, product ``Unknown``, amount 0.00."""
    return events.select(
        "event_id",
        F.when(F.col("event_type").isNull() | (F.col("event_type") == ""), F.lit("unknown"))
        .otherwise(F.col("event_type")).alias("event_type"),
        F.coalesce(F.col("product_name"), F.lit("Unknown")).alias("product_name"),
        F.coalesce(F.col("total_amount"), F.lit(0).cast("decimal(10,2)")).cast("decimal(10,2)")
        .alias("total_amount"),
    )


def flatten_events(events: DataFrame) -> DataFrame:
    """The flat stored layout: location lifted to city and country, reason as exit_reason.

    Values are copied as they are (no trimming or recasing); ``event_date``
    is added for date partitioning.
    """
    return events.select(
        "event_id", "event_time", "event_type", "session_id", "user_id", "user_name",
        "user_segment", "device",
        F.col("location.city").alias("city"),
        F.col("location.country").alias("country"),
        "product_id", "product_name", "product_price", "product_category", "order_id",
        "total_amount", "payment_method", "session_duration_seconds",
        F.col("reason").alias("exit_reason"),
        event_date().alias("event_date"),
    )


# Broker topic of each event type; every other type (checkout_start, unknown
# or differently cased names) goes to page_views.
TOPIC_OF_TYPE = {
    "product_view": "page_views",
    "search": "page_views",
    "add_to_cart": "cart_events",
    "remove_from_cart": "cart_events",
    "purchase": "purchases",
    "session_start": "sessions",
    "session_end": "sessions",
}
DEFAULT_TOPIC = "page_views"


def topic_of(event_type: Column) -> Column:
    topic = F.lit(DEFAULT_TOPIC)
    for name, target in TOPIC_OF_TYPE.items():
        if target != DEFAULT_TOPIC:
            topic = F.when(event_type == name, F.lit(target)).otherwise(topic)
    return topic


def message_key(topic: Column) -> Column:
    """``user_id``; on ``sessions`` the session id unless it is empty; empty keys become NULL."""
    session_key = F.coalesce(F.nullif(F.col("session_id"), F.lit("")), F.col("user_id"))
    key = F.when(topic == "sessions", session_key).otherwise(F.col("user_id"))
    return F.nullif(key, F.lit(""))


def route_events(events: DataFrame) -> DataFrame:
    """Attach the broker topic and message key of each event."""
    topic = topic_of(F.col("event_type"))
    return events.withColumn("topic", topic).withColumn("msg_key", message_key(F.col("topic")))


def enrich_events(events: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Attach user profile and catalogue attributes with left joins.

    Both dimensions have one row per id.  They are joined with plain equi
    joins; adaptive execution turns a join into a broadcast when the
    dimension's measured size is under the broadcast threshold and keeps a
    shuffle join otherwise, so a catalogue or user table of any size works.
    Joining on ids never multiplies event rows.
    """
    u = users.select(
        F.col("user_id").alias("_u_id"), "join_date", "email",
        F.col("user_segment").alias("profile_segment"),
    )
    p = products.select(
        F.col("product_id").alias("_p_id"),
        F.col("product_name").alias("catalog_name"),
        F.col("category").alias("catalog_category"),
        F.col("price").alias("catalog_price"),
        "stock",
    )
    return (
        events.join(u, F.col("user_id") == F.col("_u_id"), "left")
        .join(p, F.col("product_id") == F.col("_p_id"), "left")
        .drop("_u_id", "_p_id")
    )


FLATTEN_EVENTS_SQL = """
SELECT event_id, event_time, event_type, session_id, user_id, user_name, user_segment, device,
       location.city AS city, location.country AS country, product_id, product_name, product_price,
       product_category, order_id, total_amount, payment_method, session_duration_seconds,
       reason AS exit_reason, CAST(timezone('UTC', event_time) AS DATE) AS event_date
FROM shop_events
"""

ROUTE_EVENTS_SQL = """
WITH t AS (
  SELECT event_id, event_type, session_id, user_id,
         CASE WHEN event_type IN ('product_view', 'search') THEN 'page_views'
              WHEN event_type IN ('add_to_cart', 'remove_from_cart') THEN 'cart_events'
              WHEN event_type = 'purchase' THEN 'purchases'
              WHEN event_type IN ('session_start', 'session_end') THEN 'sessions'
              ELSE 'page_views' END AS topic
  FROM shop_events)
SELECT event_id, event_type, topic,
       nullif(CASE WHEN topic = 'sessions' THEN coalesce(nullif(session_id, ''), user_id) ELSE user_id END, '')
         AS msg_key
FROM t
"""

ENRICH_EVENTS_SQL = """
SELECT e.event_id, e.user_id, e.product_id, u.join_date, u.email, u.user_segment AS profile_segment,
       p.product_name AS catalog_name, p.category AS catalog_category, p.price AS catalog_price, p.stock
FROM shop_events e LEFT JOIN shop_users u ON e.user_id = u.user_id
LEFT JOIN catalog_products p ON e.product_id = p.product_id
"""

FILL_DEFAULTS_SQL = """
SELECT event_id, CASE WHEN event_type IS NULL OR event_type = '' THEN 'unknown' ELSE event_type END AS event_type,
       coalesce(product_name, 'Unknown') AS product_name,
       CAST(coalesce(total_amount, 0) AS DECIMAL(10,2)) AS total_amount
FROM shop_events
"""

RECENT_EVENTS_SQL = """
SELECT event_id, event_time, event_type, user_id FROM shop_events
WHERE event_time BETWEEN TIMESTAMPTZ '2026-03-13 19:25:00+00' AND TIMESTAMPTZ '2026-03-13 19:30:00+00'
"""
