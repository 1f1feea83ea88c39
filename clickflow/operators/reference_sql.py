"""Building blocks for the DuckDB reference queries kept beside each report.

Each report module keeps, as top-level constants, a DuckDB query that states
what the report returns over the raw tables (registered as views under
their own names).  The tests run both and compare.  These fragments are
shared by those constants.
"""

from __future__ import annotations

from clickflow.functions.numeric import half_up_sql

# The stored event table: first write (earliest ingested_at) per event_id.
STORED = (
    "stored AS (SELECT * EXCLUDE (_copy_no) FROM ("
    "SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at NULLS LAST, device NULLS LAST, "
    "product_id NULLS LAST, session_duration_seconds NULLS LAST, user_id NULLS LAST) AS _copy_no "
    "FROM shop_events) WHERE _copy_no = 1)"
)


def utc_date(column: str = "event_time") -> str:
    return f"CAST(timezone('UTC', {column}) AS DATE)"


def pct(num: str, den: str) -> str:
    return f"CAST({half_up_sql(num, den)} AS DECIMAL(12,2))"


def money_avg(total: str, count: str) -> str:
    return f"CAST({half_up_sql(total, count, factor=1, num_scale=2)} AS DECIMAL(12,2))"


def drop_pct(cur: str, prev: str) -> str:
    return f"CAST({half_up_sql(f'({prev}) - ({cur})', prev)} AS DECIMAL(12,2))"
