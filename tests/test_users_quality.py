"""User, quality, product and traffic reports against DuckDB reference queries."""

from __future__ import annotations

import pytest

from clickflow.operators import quality, traffic, users
from clickflow.operators.events import stored_events
from clickflow.sources.tables import catalog_products, shop_events, shop_users


def _stored(spark, folder):
    return stored_events(shop_events(spark, folder))


def _exact_counts(folder, sql):
    import duckdb
    from clickflow.sources.tables import table_path
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW shop_events AS SELECT * FROM read_parquet('{table_path(folder, 'shop_events')}')")
    return {r[0]: r[1:] for r in con.sql(sql).fetchall()}


def test_approx_daily_users_within_error(spark, sf001):
    got = {r[0]: (r[1], r[2]) for r in traffic.approx_daily_users(shop_events(spark, sf001)).collect()}
    exact = _exact_counts(sf001, "SELECT CAST(timezone('UTC', event_time) AS DATE), count(DISTINCT user_id), "
                                 "count(DISTINCT session_id) FROM shop_events GROUP BY 1")
    assert set(got) == set(exact)
    for day, (u, s) in got.items():
        eu, es = exact[day]
        assert abs(u - eu) <= 0.15 * eu and abs(s - es) <= 0.15 * es
    within = sum(abs(got[d][0] - exact[d][0]) <= 0.05 * exact[d][0] for d in got)
    assert within >= 0.95 * len(got)
