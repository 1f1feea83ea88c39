"""Cart reminders, history checks and metric uptime against their reference queries and small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from clickflow.operators import carts, checks, uptime
from clickflow.plans import over_tables
from tests.compare import assert_same

CASES = {
    "abandoned_cart_reminders": (over_tables.abandoned_cart_reminders, carts.ABANDONED_CART_REMINDERS_SQL),
    "data_quality_report": (over_tables.data_quality_report, checks.DATA_QUALITY_REPORT_SQL),
    "live_metric_uptime": (over_tables.live_metric_uptime, uptime.LIVE_METRIC_UPTIME_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, sf001, odd_folder, name):
    run, sql = CASES[name]
    for folder in (sf001, odd_folder):
        assert_same(run(spark, folder), folder, sql)


def test_gaps_join_over_writes_that_were_never_live(spark):
    at = lambda minute: dt.datetime(2026, 3, 1, 10, minute)
    rows = [
        ("a", "1", at(0), at(10)), ("a", "2", at(20), at(15)), ("a", "3", at(30), None), ("a", "3", at(30), at(31)),
        ("b", "x", at(50), at(40)), ("c", "1", at(50), None)]
    store = spark.createDataFrame(rows, "metric_key string, value_json string, updated_at timestamp, expires_at timestamp")
    got = {r["metric_key"]: (r["writes"], r["live_seconds"], float(r["live_percent"]), r["gaps"], r["longest_gap_seconds"])
           for r in uptime.live_metric_uptime(store).collect()}
    assert got == {"a": (4, 1800, 60.0, 1, 1200), "b": (1, 0, 0.0, 1, 3000), "c": (1, 0, 0.0, 1, 3000)}
    one = uptime.live_metric_uptime(store.filter("metric_key = 'b'")).collect()[0]
    assert (one["live_percent"], one["gaps"], one["longest_gap_seconds"]) == (None, 0, 0)
    assert uptime.live_metric_uptime(store.limit(0)).count() == 0
