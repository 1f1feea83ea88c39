"""Session-level reports: summaries, outcomes, journey checks, time to purchase,
gap-based re-sessionisation and per-session attribution reports.

Sessions are the upstream ``session_id``.  Per-session facts are one
aggregation keyed by ``session_id``; "the earliest/latest event" picks use
``min``/``max`` over a struct whose first field is the time, so no sort of a
whole session is needed and Spark combines partial results before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.numeric import half_up_sql, money_mean, percent, ratio_half_up
from clickflow.operators.events import (
    ADD_TO_CART, CHECKOUT_START, PURCHASE, SESSION_END, SESSION_START,
)
from clickflow.operators.reference_sql import STORED, money_avg, pct


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.call_function("div", F.unix_micros(end) - F.unix_micros(start), F.lit(1_000_000))


def _latest_end() -> Column:
    """The latest session_end of a group as a struct; ties go to the smallest reason."""
    return F.min(F.when(
        F.col("event_type") == SESSION_END,
        F.struct((-F.unix_micros("event_time")).alias("neg_t"), F.col("reason").alias("reason"),
                 F.col("event_time").alias("t"), F.col("session_duration_seconds").alias("dur")),
    ))


def session_summary(stored: DataFrame) -> DataFrame:
    """Per session: user of its earliest event, event count, duration, exit reason, pages viewed."""
    agg = stored.groupBy("session_id").agg(
        F.min(F.struct("event_time", "user_id")).alias("_first"),
        F.count(F.lit(1)).alias("event_count"),
        F.min("event_time").alias("_t0"),
        F.max("event_time").alias("_t1"),
        _latest_end().alias("_end"),
        F.count_if(F.col("event_type") != SESSION_END).cast("long").alias("pages_viewed"),
    )
    return agg.select(
        "session_id",
        F.col("_first.user_id").alias("user_id"),
        "event_count",
        whole_seconds_between(F.col("_t0"), F.col("_t1")).alias("duration_seconds"),
        F.coalesce(F.col("_end.reason"), F.lit("unknown")).alias("exit_reason"),
        "pages_viewed",
    )


SESSION_SUMMARY_SQL = f"""
WITH {STORED}, a AS (
  SELECT session_id, arg_min_null(user_id, (event_time, user_id)) AS user_id, count(*) AS event_count,
         min(event_time) AS t0, max(event_time) AS t1,
         arg_min_null(reason, (-epoch_us(event_time), reason)) FILTER (WHERE event_type = 'session_end') AS reason,
         count(*) FILTER (WHERE event_type <> 'session_end') AS pages_viewed
  FROM stored GROUP BY 1)
SELECT session_id, user_id, event_count,
       CAST(trunc((epoch_us(t1) - epoch_us(t0)) / 1000000) AS BIGINT) AS duration_seconds,
       coalesce(reason, 'unknown') AS exit_reason, pages_viewed
FROM a
"""


def session_outcomes(stored: DataFrame) -> DataFrame:
    """Label each session by the furthest stage it reached."""
    agg = stored.groupBy("session_id").agg(
        F.bool_or(F.col("event_type") == PURCHASE).alias("_p"),
        F.bool_or(F.col("event_type") == CHECKOUT_START).alias("_k"),
        F.bool_or(F.col("event_type") == ADD_TO_CART).alias("_c"),
        _latest_end().alias("_end"),
    )
    outcome = (
        F.when(F.col("_p"), "purchase_completed")
        .when(F.col("_k"), "checkout_abandoned")
        .when(F.col("_c"), "cart_abandoned")
        .when(F.col("_end.reason") == "no_items_added", "no_items_added")
        .otherwise("browsing_only")
    )
    return agg.select("session_id", outcome.alias("outcome"))


SESSION_OUTCOMES_SQL = f"""
WITH {STORED}, a AS (
  SELECT session_id, bool_or(event_type = 'purchase') AS p, bool_or(event_type = 'checkout_start') AS k,
         bool_or(event_type = 'add_to_cart') AS c,
         arg_min_null(reason, (-epoch_us(event_time), reason)) FILTER (WHERE event_type = 'session_end') AS reason
  FROM stored GROUP BY 1)
SELECT session_id, CASE WHEN p THEN 'purchase_completed' WHEN k THEN 'checkout_abandoned'
                        WHEN c THEN 'cart_abandoned' WHEN reason = 'no_items_added' THEN 'no_items_added'
                        ELSE 'browsing_only' END AS outcome
FROM a
"""


def session_integrity_check(stored: DataFrame) -> DataFrame:
    """Sessions whose events break the journey's shape, with the sorted list of problems.

    ``many_users`` compares the smallest and largest user id instead of
    counting distinct ids, which keeps the aggregate a single pass.
    """
    agg = stored.groupBy("session_id").agg(
        F.count_if(F.col("event_type") == SESSION_START).alias("_starts"),
        F.count_if(F.col("event_type") == SESSION_END).alias("_ends"),
        _latest_end().alias("_end"),
        F.min("event_time").alias("_t0"),
        F.max("event_time").alias("_t1"),
        F.min("user_id").alias("_u0"),
        F.max("user_id").alias("_u1"),
    )
    end_t = F.col("_end.t")
    dur = F.col("_end.dur")
    checks = [  # in ascending order of the issue names
        ("after_end", end_t.isNotNull() & (F.col("_t1") > end_t)),
        ("bad_duration", end_t.isNotNull() & dur.isNotNull()
         & (F.abs(dur.cast("long") - whole_seconds_between(F.col("_t0"), end_t)) > 1)),
        ("many_ends", F.col("_ends") > 1),
        ("many_users", F.col("_u0") != F.col("_u1")),
        ("no_end", F.col("_ends") == 0),
        ("no_start", F.col("_starts") == 0),
    ]
    issues = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                      lambda x: x.isNotNull())
    return agg.select("session_id", issues.alias("issues")).filter(F.size("issues") > 0)


SESSION_INTEGRITY_CHECK_SQL = f"""
WITH {STORED}, a AS (
  SELECT session_id, count(*) FILTER (WHERE event_type = 'session_start') AS starts,
         count(*) FILTER (WHERE event_type = 'session_end') AS ends,
         arg_min_null(event_time, (-epoch_us(event_time), reason)) FILTER (WHERE event_type = 'session_end') AS end_t,
         arg_min_null(session_duration_seconds, (-epoch_us(event_time), reason)) FILTER (WHERE event_type = 'session_end') AS dur,
         min(event_time) AS t0, max(event_time) AS t1, count(DISTINCT user_id) AS users
  FROM stored GROUP BY 1),
i AS (
  SELECT session_id, list_filter([
    CASE WHEN end_t IS NOT NULL AND t1 > end_t THEN 'after_end' END,
    CASE WHEN end_t IS NOT NULL AND dur IS NOT NULL
              AND abs(dur - CAST(trunc((epoch_us(end_t) - epoch_us(t0)) / 1000000) AS BIGINT)) > 1 THEN 'bad_duration' END,
    CASE WHEN ends > 1 THEN 'many_ends' END,
    CASE WHEN users > 1 THEN 'many_users' END,
    CASE WHEN ends = 0 THEN 'no_end' END,
    CASE WHEN starts = 0 THEN 'no_start' END], lambda x: x IS NOT NULL) AS issues
  FROM a)
SELECT session_id, issues FROM i WHERE len(issues) > 0
"""


def time_to_purchase(stored: DataFrame) -> DataFrame:
    """Per purchase day: how long purchasing sessions took from their first event to the purchase.

    Median and 90th percentile are exact: durations are first counted per
    (day, seconds) - a histogram far smaller than the sessions - and the
    cumulative counts of that histogram locate the percentiles.
    """
    per_session = (
        stored.groupBy("session_id")
        .agg(F.min("event_time").alias("_t0"),
             F.min(F.when(F.col("event_type") == PURCHASE, F.col("event_time"))).alias("_tp"))
        .filter(F.col("_tp").isNotNull())
        .select(F.to_date("_tp").alias("day"),
                whole_seconds_between(F.col("_t0"), F.col("_tp")).alias("seconds"))
    )
    hist = per_session.groupBy("day", "seconds").agg(F.count(F.lit(1)).alias("n"))
    by_value = Window.partitionBy("day").orderBy("seconds").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole_day = Window.partitionBy("day")
    ranked = hist.select(
        "day", "seconds", "n",
        F.sum("n").over(by_value).alias("cum"),
        F.sum("n").over(whole_day).alias("total"),
    )
    return ranked.groupBy("day").agg(
        F.first("total").alias("sessions"),
        ratio_half_up(F.sum(F.col("seconds") * F.col("n")), F.first("total")).alias("avg_seconds"),
        F.min(F.when(F.col("cum") * 2 >= F.col("total"), F.col("seconds"))).alias("median_seconds"),
        F.min(F.when(F.col("cum") * 10 >= F.col("total") * 9, F.col("seconds"))).alias("p90_seconds"),
        F.max("seconds").alias("max_seconds"),
    ).select("day", F.col("sessions").cast("long"), "avg_seconds",
             F.col("median_seconds").cast("long"), F.col("p90_seconds").cast("long"),
             F.col("max_seconds").cast("long"))


TIME_TO_PURCHASE_SQL = f"""
WITH {STORED}, s AS (
  SELECT min(event_time) AS t0, min(event_time) FILTER (WHERE event_type = 'purchase') AS tp
  FROM stored GROUP BY session_id),
d AS (SELECT CAST(timezone('UTC', tp) AS DATE) AS day,
             CAST(trunc((epoch_us(tp) - epoch_us(t0)) / 1000000) AS BIGINT) AS seconds
      FROM s WHERE tp IS NOT NULL),
h AS (SELECT day, seconds, count(*) AS n FROM d GROUP BY 1, 2),
c AS (SELECT *, sum(n) OVER (PARTITION BY day ORDER BY seconds) AS cum,
             sum(n) OVER (PARTITION BY day) AS total FROM h)
SELECT day, CAST(max(total) AS BIGINT) AS sessions,
       CAST({half_up_sql('sum(seconds * n)', 'max(total)', factor=1)} AS DECIMAL(12,2)) AS avg_seconds,
       min(seconds) FILTER (WHERE cum * 2 >= total) AS median_seconds,
       min(seconds) FILTER (WHERE cum * 10 >= total * 9) AS p90_seconds,
       max(seconds) AS max_seconds
FROM c GROUP BY day
"""


def gap_sessions(stored: DataFrame, gap_minutes: int = 30, bucket_seconds: int = 60) -> DataFrame:
    """Re-split each user's activity into sessions at inactivity gaps over ``gap_minutes``.

    A per-user sort would put all of one account's events into one task,
    and one shop kiosk account holds a large share of all events.  Instead:

    1. Events are grouped into fixed time buckets per user (``bucket_seconds``,
       shorter than the gap, so no gap can open inside a bucket).
    2. The bucket table - at most one row per user per bucket, so a busy
       account's rows are bounded by the length of the history, not by its
       event count - is ordered per user to flag buckets that open a new
       session and number the sessions with a running sum.
    3. Events are joined back on (user, bucket), which spreads a busy
       account over all its buckets, and aggregated once per gap session.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    ev = (
        stored.filter(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
        .select("user_id", "session_id", "event_time",
                F.call_function("div", F.unix_micros("event_time"), F.lit(bucket_seconds * 1_000_000))
                .alias("bucket"))
    )
    buckets = ev.groupBy("user_id", "bucket").agg(
        F.min("event_time").alias("b_first"), F.max("event_time").alias("b_last"))
    per_user = Window.partitionBy("user_id").orderBy("bucket")
    prev_last = F.lag("b_last").over(per_user)
    opens = prev_last.isNull() | (
        (F.unix_micros("b_first") - F.unix_micros(prev_last)) > F.lit(gap_us))
    numbered = buckets.withColumn("_opens", opens.cast("int")).withColumn(
        "gap_no", F.sum("_opens").over(per_user.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("int")).select("user_id", "bucket", "gap_no")
    return (
        ev.join(numbered, ["user_id", "bucket"])
        .groupBy("user_id", "gap_no")
        .agg(
            F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
            F.count(F.lit(1)).alias("events"), F.countDistinct("session_id").alias("upstream_sessions"),
        )
    )


GAP_SESSIONS_SQL = f"""
WITH {STORED}, e AS (
  SELECT user_id, session_id, event_time,
         lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev_t
  FROM stored WHERE user_id IS NOT NULL AND user_id <> ''),
f AS (SELECT *, CASE WHEN prev_t IS NULL OR epoch_us(event_time) - epoch_us(prev_t) > 1800000000 THEN 1 ELSE 0 END AS opens FROM e),
g AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS gap_no FROM f)
SELECT user_id, CAST(gap_no AS INTEGER) AS gap_no, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS events, count(DISTINCT session_id) AS upstream_sessions
FROM g GROUP BY 1, 2
"""


def _conversion_columns() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("purchased")).cast("long").alias("purchasing_sessions"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    ]


def segment_device_conversion(stored: DataFrame) -> DataFrame:
    """Per session date, user segment and device (of the session's earliest event): conversion."""
    sessions = stored.groupBy("session_id").agg(
        F.min(F.struct("event_time", "event_id", "user_segment", "device")).alias("_first"),
        F.bool_or(F.col("event_type") == PURCHASE).alias("purchased"),
        F.sum(F.when(F.col("event_type") == PURCHASE, F.col("total_amount"))).alias("revenue"),
    )
    out = sessions.groupBy(
        F.to_date("_first.event_time").alias("session_date"),
        F.col("_first.user_segment").alias("user_segment"),
        F.col("_first.device").alias("device"),
    ).agg(*_conversion_columns())
    return out.select(
        "session_date", "user_segment", "device", "sessions", "purchasing_sessions",
        percent(F.col("purchasing_sessions"), F.col("sessions")).alias("conversion"), "revenue")


SEGMENT_DEVICE_CONVERSION_SQL = f"""
WITH {STORED}, s AS (
  SELECT session_id, arg_min_null(event_time, (event_time, event_id)) AS t,
         arg_min_null(user_segment, (event_time, event_id)) AS user_segment,
         arg_min_null(device, (event_time, event_id)) AS device,
         bool_or(event_type = 'purchase') AS purchased,
         sum(total_amount) FILTER (WHERE event_type = 'purchase') AS revenue
  FROM stored GROUP BY 1),
g AS (SELECT CAST(timezone('UTC', t) AS DATE) AS session_date, user_segment, device, count(*) AS sessions,
             count(*) FILTER (WHERE purchased) AS purchasing_sessions,
             CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) AS revenue
      FROM s GROUP BY 1, 2, 3)
SELECT session_date, user_segment, device, sessions, purchasing_sessions,
       {pct('purchasing_sessions', 'sessions')} AS conversion, revenue FROM g
"""


def referrer_conversion(stored: DataFrame) -> DataFrame:
    """Sessions, purchasing sessions, conversion and revenue by referrer and landing page.

    Each session's referrer and landing page come from its earliest
    session_start; sessions without one are left out.
    """
    sessions = stored.groupBy("session_id").agg(
        F.min(F.when(F.col("event_type") == SESSION_START,
                     F.struct("event_time", "event_id", "referrer", "landing_page"))).alias("_start"),
        F.bool_or(F.col("event_type") == PURCHASE).alias("purchased"),
        F.sum(F.when(F.col("event_type") == PURCHASE, F.col("total_amount"))).alias("revenue"),
    ).filter(F.col("_start").isNotNull())
    out = sessions.groupBy(
        F.col("_start.referrer").alias("referrer"), F.col("_start.landing_page").alias("landing_page"),
    ).agg(*_conversion_columns())
    return out.select(
        "referrer", "landing_page", "sessions", "purchasing_sessions",
        percent(F.col("purchasing_sessions"), F.col("sessions")).alias("conversion"), "revenue")


REFERRER_CONVERSION_SQL = f"""
WITH {STORED}, s AS (
  SELECT session_id,
         arg_min_null(referrer, (event_time, event_id)) FILTER (WHERE event_type = 'session_start') AS referrer,
         arg_min_null(landing_page, (event_time, event_id)) FILTER (WHERE event_type = 'session_start') AS landing_page,
         count(*) FILTER (WHERE event_type = 'session_start') AS starts,
         bool_or(event_type = 'purchase') AS purchased,
         sum(total_amount) FILTER (WHERE event_type = 'purchase') AS revenue
  FROM stored GROUP BY 1),
g AS (SELECT referrer, landing_page, count(*) AS sessions, count(*) FILTER (WHERE purchased) AS purchasing_sessions,
             CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) AS revenue
      FROM s WHERE starts > 0 GROUP BY 1, 2)
SELECT referrer, landing_page, sessions, purchasing_sessions,
       {pct('purchasing_sessions', 'sessions')} AS conversion, revenue FROM g
"""


def checkout_abandonment_report(stored: DataFrame) -> DataFrame:
    """Abandoned checkouts by abandonment stage and the shipping method last chosen in the session."""
    ends = stored.filter(
        (F.col("event_type") == SESSION_END) & (F.col("reason") == "checkout_abandoned")
    ).select("session_id", "abandonment_stage", "cart_value")
    checkouts = (
        stored.filter(F.col("event_type") == CHECKOUT_START)
        .groupBy(F.col("session_id").alias("_sid"))
        .agg(F.max(F.struct("event_time", "shipping_method")).alias("_last"))
    )
    joined = ends.join(checkouts, F.col("session_id") == F.col("_sid"), "left")
    out = joined.groupBy("abandonment_stage", F.col("_last.shipping_method").alias("shipping_method")).agg(
        F.countDistinct("session_id").alias("sessions"),
        F.sum("cart_value").alias("_sum"),
        F.count("cart_value").alias("_n"),
    )
    return out.select(
        "abandonment_stage", "shipping_method", "sessions",
        F.coalesce(F.col("_sum"), F.lit(0)).cast("decimal(20,2)").alias("lost_value"),
        money_mean(F.col("_sum"), F.col("_n")).alias("avg_cart"),
    )


CHECKOUT_ABANDONMENT_REPORT_SQL = f"""
WITH {STORED},
e AS (SELECT session_id, abandonment_stage, cart_value FROM stored
      WHERE event_type = 'session_end' AND reason = 'checkout_abandoned'),
k AS (SELECT session_id, arg_max_null(shipping_method, (event_time, shipping_method)) AS shipping_method
      FROM stored WHERE event_type = 'checkout_start' GROUP BY 1),
g AS (SELECT e.abandonment_stage, k.shipping_method, count(DISTINCT e.session_id) AS sessions,
             sum(cart_value) AS s, count(cart_value) AS n
      FROM e LEFT JOIN k ON e.session_id = k.session_id GROUP BY 1, 2)
SELECT abandonment_stage, shipping_method, sessions, CAST(coalesce(s, 0) AS DECIMAL(20,2)) AS lost_value,
       {money_avg('s', 'n')} AS avg_cart FROM g
"""


def session_purchase_flags(stored: DataFrame) -> DataFrame:
    """Sessions holding at least one purchase event (one row each)."""
    return stored.filter(F.col("event_type") == PURCHASE).select("session_id").distinct()



def checkout_shipping_conversion(stored: DataFrame) -> DataFrame:
    """Per shipping method chosen at a session's latest checkout: sessions, purchases, revenue.

    Shows whether the delivery option picked at checkout goes with
    finishing the order.  Sessions without a checkout are left out; a NULL
    method forms its own group.
    """
    per_session = stored.groupBy("session_id").agg(
        F.max(F.when(F.col("event_type") == CHECKOUT_START,
                     F.struct("event_time", "shipping_method"))).alias("_last"),
        F.bool_or(F.col("event_type") == PURCHASE).alias("purchased"),
        F.sum(F.when(F.col("event_type") == PURCHASE, F.col("total_amount"))).alias("revenue"),
    ).filter(F.col("_last").isNotNull())
    out = per_session.groupBy(F.col("_last.shipping_method").alias("shipping_method")).agg(
        *_conversion_columns())
    return out.select(
        "shipping_method", "sessions", "purchasing_sessions",
        percent(F.col("purchasing_sessions"), F.col("sessions")).alias("conversion"), "revenue")


CHECKOUT_SHIPPING_CONVERSION_SQL = f"""
WITH {STORED}, s AS (
  SELECT session_id,
         arg_max_null(shipping_method, (event_time, shipping_method)) FILTER (WHERE event_type = 'checkout_start') AS shipping_method,
         count(*) FILTER (WHERE event_type = 'checkout_start') AS checkouts,
         bool_or(event_type = 'purchase') AS purchased,
         sum(total_amount) FILTER (WHERE event_type = 'purchase') AS revenue
  FROM stored GROUP BY 1),
g AS (SELECT shipping_method, count(*) AS sessions, count(*) FILTER (WHERE purchased) AS purchasing_sessions,
             CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) AS revenue
      FROM s WHERE checkouts > 0 GROUP BY 1)
SELECT shipping_method, sessions, purchasing_sessions, {pct('purchasing_sessions', 'sessions')} AS conversion, revenue
FROM g
"""


def session_entry_paths(stored: DataFrame, steps: int = 3) -> DataFrame:
    """The most common openings of a session: its first ``steps`` event types, in time order.

    ``row_number() <= steps`` per session keeps only each session's first
    events (Spark cuts them map-side, so even a huge session sends a few
    rows); the path is those types joined with ``>`` (ties in time by event
    id).  Per path: sessions, sessions with a purchase, and conversion.
    """
    first = Window.partitionBy("session_id").orderBy("event_time", "event_id")
    openings = (
        stored.withColumn("_step", F.row_number().over(first))
        .filter(F.col("_step") <= steps)
        .groupBy("session_id")
        .agg(F.array_sort(F.collect_list(F.struct("_step", "event_type"))).alias("_steps"))
        .select("session_id", F.concat_ws(">", F.transform("_steps", lambda s: s["event_type"])).alias("path"))
    )
    bought = stored.groupBy("session_id").agg(
        F.bool_or(F.col("event_type") == PURCHASE).alias("purchased"))
    out = openings.join(bought, "session_id").groupBy("path").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("purchased")).cast("long").alias("purchasing_sessions"))
    return out.withColumn("conversion", percent(F.col("purchasing_sessions"), F.col("sessions")))


SESSION_ENTRY_PATHS_SQL = f"""
WITH {STORED},
r AS (SELECT session_id, event_type,
             row_number() OVER (PARTITION BY session_id ORDER BY event_time, event_id) AS step FROM stored),
p AS (SELECT session_id, string_agg(event_type, '>' ORDER BY step) AS path FROM r WHERE step <= 3 GROUP BY 1),
b AS (SELECT session_id, bool_or(event_type = 'purchase') AS purchased FROM stored GROUP BY 1),
g AS (SELECT path, count(*) AS sessions, count(*) FILTER (WHERE purchased) AS purchasing_sessions
      FROM p JOIN b USING (session_id) GROUP BY 1)
SELECT *, {pct('purchasing_sessions', 'sessions')} AS conversion FROM g
"""
