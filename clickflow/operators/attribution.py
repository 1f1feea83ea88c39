"""Credit purchases to the outside source that last brought their user to the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.events import PURCHASE, SESSION_START
from clickflow.operators.reference_sql import STORED


def purchase_attribution(stored: DataFrame, days: int = 7, own: str = "direct") -> DataFrame:
    """Per purchase: how many outside sources brought its user within ``days`` before it, and the latest of them.

    Sources are the referrers of session starts.  A guest (empty user id) is
    only followed within the session.  Purchases are not joined with visits,
    which would multiply for a busy account: visits are counted up to the
    purchase and up to the start of its span, first in whole hours per user,
    then within the two hours concerned.
    """
    span = days * 86_400_000_000
    guest = F.when(F.col("user_id") == "", F.col("session_id"))
    moment = F.unix_micros("event_time")
    kinds = F.col("event_type").isin(SESSION_START, PURCHASE)
    rows = stored.filter(kinds).select("event_type", "event_id", "event_time", "referrer", "user_id", guest.alias("guest"),
                                       moment.alias("moment"), "total_amount")
    # At one moment, spans begin before its visits and end after them.
    visits = rows.filter((F.col("event_type") == SESSION_START) & (F.col("referrer") != own)).select(
        "user_id", "guest", "moment", F.lit(1).alias("turn"), "event_id", F.struct("event_time", "referrer").alias("visit"))
    purchases = rows.filter(F.col("event_type") == PURCHASE)
    bounds = purchases.select(
        "user_id", "guest", "event_id", F.inline(F.array(
            F.struct((F.col("moment") - span).alias("moment"), F.lit(0).alias("turn")),
            F.struct(F.col("moment"), F.lit(2).alias("turn")))))
    points = visits.unionByName(bounds, allowMissingColumns=True).withColumn(
        "hour", F.floor(F.col("moment") / 3_600_000_000))

    who = ["user_id", "guest"]
    order = ["moment", "turn", F.desc("event_id")]  # of visits at one moment, the smallest id comes last
    upto = Window.partitionBy(*who, "hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = points.withColumns({
        "seen": F.count("visit").over(upto), "latest": F.last("visit", ignorenulls=True).over(upto)}).filter("turn <> 1")
    before = Window.partitionBy(*who).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = points.groupBy(*who, "hour").agg(
        F.count("visit").alias("visits"),
        F.min_by("visit", F.when(F.col("turn") == 1, F.struct((-F.col("moment")).alias("m"), "event_id"))).alias("last_visit"),
    ).select(*who, "hour", F.coalesce(F.sum("visits").over(before), F.lit(0)).alias("seen_before"),
             F.last("last_visit", ignorenulls=True).over(before).alias("latest_before"))
    same = [inside[c].eqNullSafe(hours[c]) for c in (*who, "hour")]
    counted = inside.join(hours, same).select(
        "event_id", "turn", (F.col("seen") + F.col("seen_before")).alias("seen"),
        F.coalesce("latest", "latest_before").alias("latest"))
    per_purchase = counted.groupBy("event_id").agg(
        F.sum(F.when(F.col("turn") == 2, F.col("seen")).otherwise(-F.col("seen"))).alias("touches"),
        F.max(F.when(F.col("turn") == 2, F.col("latest"))).alias("latest"))
    touched = F.col("touches") > 0
    return purchases.select("event_id", "user_id", "total_amount").join(per_purchase, "event_id").select(
        "event_id", "user_id", "total_amount", "touches",
        F.when(touched, F.col("latest.event_time")).alias("touch_time"),
        F.when(touched, F.col("latest.referrer")).otherwise(own).alias("referrer"))


PURCHASE_ATTRIBUTION_SQL = f"""
WITH {STORED},
t AS (SELECT * FROM stored WHERE event_type = 'session_start' AND referrer <> 'direct'),
p AS (SELECT * FROM stored WHERE event_type = 'purchase'),
j AS (SELECT p.event_id, p.user_id, p.total_amount, t.event_time AS touch_time, t.referrer, t.event_id AS touch_id
      FROM p LEFT JOIN t ON p.user_id = t.user_id AND (p.user_id <> '' OR p.session_id = t.session_id)
       AND t.event_time <= p.event_time AND t.event_time >= p.event_time - INTERVAL 168 HOUR)
SELECT event_id, any_value(user_id) AS user_id, any_value(total_amount) AS total_amount, count(touch_id) AS touches,
       max(touch_time) AS touch_time,
       coalesce(first(referrer ORDER BY touch_time DESC, touch_id), 'direct') AS referrer
FROM j GROUP BY event_id
"""
