"""Physical plans: no Python UDF nodes, one scan per funnel, pruned and pushed-down scans."""

from __future__ import annotations

import re

import pytest

from clickflow.plans import over_tables

BATCH_QUERIES = [
    "table_stats", "day_summary", "daily_trend", "conversion_funnel", "hourly_traffic",
    "event_type_breakdown", "daily_event_volume", "view_conversion", "funnel_all_time", "funnel_dropoff",
    "conversion_vs_target", "purchase_funnel", "top_viewed_products", "top_products", "top_users_by_revenue",
    "daily_user_metrics", "daily_product_metrics", "user_cohorts", "daily_conversion_funnel", "hourly_metrics",
    "top_products_daily", "session_summary", "session_outcomes", "session_integrity_check", "time_to_purchase",
    "gap_sessions", "segment_device_conversion", "referrer_conversion", "checkout_abandonment_report",
    "order_lines", "cart_value", "price_orders", "order_reconciliation", "category_revenue_daily",
    "payment_method_mix", "weekly_retention", "new_vs_returning_users", "duplicate_event_report",
    "late_arrival_report", "orphan_references", "product_price_drift", "product_dwell_time",
    "search_terms_report", "approx_daily_users", "approx_product_reach", "volume_anomalies_filled",
    "traffic_baseline_anomalies", "cart_abandonment", "current_revenue", "metric_snapshot_upsert",
    "metric_history", "metric_lookup", "parse_events", "rejected_messages", "new_events", "flatten_events",
    "route_events", "enrich_events", "fill_defaults", "recent_events", "delivery_stats", "event_replay",
    "session_funnel_by_device", "hourly_rollup_reconciliation", "checkout_shipping_conversion",
    "repeat_purchase_interval", "basket_size_distribution", "session_entry_paths",
    "product_affinity_lift",
]


def _plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_udfs(spark, sf0001, name):
    plan = _plan(getattr(over_tables, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, (name, node)


@pytest.mark.parametrize("name", ["funnel_all_time", "funnel_dropoff", "purchase_funnel",
                                  "view_conversion", "conversion_vs_target"])
def test_one_scan_per_funnel(spark, sf0001, name):
    plan = _plan(getattr(over_tables, name)(spark, sf0001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.MULTILINE)) == 1


def test_reports_read_only_their_columns(spark, sf0001):
    plan = _plan(over_tables.table_stats(spark, sf0001))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("items" not in r and "query" not in r and "location" not in r for r in read)


def test_filters_reach_the_scan(spark, sf0001):
    plan = _plan(over_tables.recent_events(spark, sf0001))
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in plan
    lookup = _plan(over_tables.metric_lookup(spark, sf0001))
    assert "LessThanOrEqual(updated_at" in lookup


@pytest.mark.parametrize("name", ["conversion_funnel", "day_summary", "hourly_traffic", "daily_trend"])
def test_reports_on_some_days_shuffle_only_their_events(spark, sf0001, name):
    """The ids of those days go to the history; only the copies they find are de-duplicated."""
    plan = getattr(over_tables, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(event_id.*?BroadcastHashJoin \[event_id[^\n]*LeftSemi", plan, re.DOTALL)
    assert "GreaterThanOrEqual(event_time" in plan


def test_rollup_refresh_moves_only_repeated_events(spark, sf0001, monkeypatch):
    monkeypatch.setattr(over_tables.rollup_plan, "refresh_rollups", lambda spark, stored, *others: stored)
    plan = _plan(over_tables.rollup_refresh(spark, sf0001))
    assert "BroadcastHashJoin LeftAnti" in plan and len(re.findall(r"- Exchange \(\d+\)", plan)) == 1
    assert re.search(r"- Exchange \(\d+\).*?BroadcastHashJoin LeftSemi", plan, re.DOTALL)
