"""SQL access to the reports: named views and a conversion-funnel table function.

``register_report_views`` exposes stored events and three reports as
temporary views so analysts can query them with ``spark.sql``; the funnel
is also a SQL table function of a date, ``calculate_conversion_rate``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import funnels, reports

# Half-up hundredths of 100 * n / d for non-negative n, in integers.
_PCT = "CAST(CAST(((2 * 10000 * {n}) + {d}) DIV (2 * {d}) AS DECIMAL(38,0)) / 100 AS DECIMAL(12,2))"

CONVERSION_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION calculate_conversion_rate(p_date DATE)
RETURNS TABLE (stage_no INT, stage STRING, count BIGINT, conversion_rate DECIMAL(12,2))
RETURN
  WITH chosen AS (
    SELECT event_type FROM stored_events
    WHERE event_time >= CAST(p_date AS TIMESTAMP) AND event_time < CAST(date_add(p_date, 1) AS TIMESTAMP)),
  found AS (SELECT event_type, count(*) AS times FROM chosen GROUP BY event_type),
  counted AS (
    SELECT stage_no, stage, CASE WHEN sum(times) OVER () > 0 THEN coalesce(times, 0) END AS count
    FROM VALUES (1, 'Sessions', 'session_start'), (2, 'Views', 'product_view'), (3, 'Carts', 'add_to_cart'),
                (4, 'Checkouts', 'checkout_start'), (5, 'Purchases', 'purchase') AS stages (stage_no, stage, event_type)
    FULL JOIN found USING (event_type)),
  compared AS (SELECT *, max(CASE stage_no WHEN 1 THEN count END) OVER () AS sessions FROM counted)
  SELECT stage_no, stage, count,
         CASE WHEN stage_no = 1 THEN CAST(100 AS DECIMAL(12,2))
              WHEN sessions > 0 THEN {_PCT.format(n='count', d='sessions')} END
  FROM compared WHERE stage_no IS NOT NULL
"""


def register_report_views(spark: SparkSession, stored: DataFrame, as_of=dt.date(2026, 3, 15)) -> list[str]:
    """Register ``stored_events``, the three report views and the funnel table function."""
    stored.createOrReplaceTempView("stored_events")
    reports.day_summary(stored, as_of).createOrReplaceTempView("v_today_summary")
    reports.daily_trend(stored, as_of).createOrReplaceTempView("v_last_7_days_trend")
    reports.top_products(stored).createOrReplaceTempView("v_top_products")
    spark.sql(CONVERSION_FUNCTION_SQL)
    return ["stored_events", "v_today_summary", "v_last_7_days_trend", "v_top_products",
            "calculate_conversion_rate"]


# Querying the table function for 2026-03-13 returns that day's five-stage funnel.
REPORT_VIEWS_FUNNEL_SQL = funnels.CONVERSION_FUNNEL_SQL
