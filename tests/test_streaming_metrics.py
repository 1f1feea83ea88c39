"""Streamed live metrics equal the batch definitions over the same table."""

from __future__ import annotations

import pytest

from clickflow.config import run_folder
from clickflow.operators import windows
from clickflow.sources.tables import shop_events, table_path
from clickflow.streaming import metrics as S
from clickflow.streaming.runner import file_stream
from tests.compare import assert_same

CASES = {
    "active_users_per_minute": (S.active_users_per_minute, windows.ACTIVE_USERS_PER_MINUTE_SQL),
    "revenue_per_minute": (S.revenue_per_minute, windows.REVENUE_PER_MINUTE_SQL),
    "event_rate": (S.event_rate, windows.EVENT_RATE_SQL),
    "cart_purchase_sessions": (S.cart_purchase_sessions, windows.CART_PURCHASE_SESSIONS_SQL),
    "volume_anomalies": (S.volume_anomalies, windows.VOLUME_ANOMALIES_SQL),
    "trending_products": (S.trending_products, windows.TRENDING_PRODUCTS_SQL),
    "running_top_products": (S.running_top_products, windows.RUNNING_TOP_PRODUCTS_SQL),
    "running_type_counts": (S.running_type_counts, windows.RUNNING_TYPE_COUNTS_SQL),
    "running_users": (S.running_users, windows.RUNNING_USERS_SQL),
    "running_rate": (S.running_rate, windows.RUNNING_RATE_SQL),
}

COLUMNS = {
    "active_users_per_minute": ["window_start", "window_end", "active_users", "total_events"],
    "event_rate": ["window_start", "window_end", "event_count", "unique_users", "events_per_second"],
    "volume_anomalies": ["window_start", "window_end", "event_count", "user_count", "kind"],
    "cart_purchase_sessions": ["window_start", "window_end", "cart_sessions", "purchase_sessions"],
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_equals_batch(spark, odd_folder, name):
    run, sql = CASES[name]
    schema = shop_events(spark, odd_folder).schema
    stream = file_stream(spark, table_path(odd_folder, "shop_events"), schema)
    result = run(stream, run_folder(spark, name))
    if name in COLUMNS:
        result = result.select(*COLUMNS[name])
    assert_same(result, odd_folder, sql)


def test_approx_running_users_close(spark, sf001):
    schema = shop_events(spark, sf001).schema
    stream = file_stream(spark, table_path(sf001, "shop_events"), schema)
    est = S.approx_running_users(stream, run_folder(spark, "approx")).collect()[0].users
    exact = windows.running_users(shop_events(spark, sf001)).collect()[0].users
    assert abs(est - exact) <= 0.05 * exact
