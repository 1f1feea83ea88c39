"""Edge cases and properties: empty days, shares, partition-independence, built sessions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clickflow.operators import orders, sessions
from clickflow.operators.events import stored_events
from clickflow.sources.tables import shop_events

EMPTY_DAY = dt.date(2031, 1, 1)


@pytest.mark.parametrize("report", [sessions.gap_sessions, sessions.time_to_purchase,
                                    orders.co_purchased_products])
def test_results_do_not_depend_on_partitioning(spark, odd_folder, report):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(report(stored_events(shop_events(spark, odd_folder).repartition(int(n) + 2))))
        a, b = results
        assert a.count() == b.count() and a.exceptAll(b).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_session_checks_on_built_journeys(spark):
    t0 = dt.datetime(2026, 3, 2, 9, 0, 0)
    # Made-up sessions for the test: a clean journey, one with two ends and a late event,
    # one without a start whose end reports a wrong duration, and one shared by two users.
    rows = [
        ("a1", "A", "u1", "session_start", t0, None, None),
        ("a2", "A", "u1", "product_view", t0 + dt.timedelta(seconds=30), None, None),
        ("a3", "A", "u1", "session_end", t0 + dt.timedelta(seconds=60), "browsing_only", 60),
        ("b1", "B", "u2", "session_start", t0, None, None),
        ("b2", "B", "u2", "session_end", t0 + dt.timedelta(seconds=10), "no_items_added", 10),
        ("b3", "B", "u2", "session_end", t0 + dt.timedelta(seconds=20), "browsing_only", 20),
        ("b4", "B", "u2", "search", t0 + dt.timedelta(seconds=25), None, None),
        ("c1", "C", "u3", "add_to_cart", t0, None, None),
        ("c2", "C", "u3", "session_end", t0 + dt.timedelta(seconds=100), "cart_abandoned", 5),
        ("d1", "D", "u4", "session_start", t0, None, None),
        ("d2", "D", "u5", "session_end", t0 + dt.timedelta(seconds=3), None, None),
    ]
    df = spark.createDataFrame(rows, "event_id string, session_id string, user_id string, event_type string, "
                                     "event_time timestamp, reason string, session_duration_seconds int")
    issues = {r.session_id: list(r.issues) for r in sessions.session_integrity_check(df).collect()}
    assert issues == {"B": ["after_end", "many_ends"], "C": ["bad_duration", "no_start"], "D": ["many_users"]}
    summary = {r.session_id: r for r in sessions.session_summary(df).collect()}
    assert summary["A"].duration_seconds == 60 and summary["A"].pages_viewed == 2
    assert summary["B"].exit_reason == "browsing_only"
    assert summary["D"].exit_reason == "unknown" and summary["D"].user_id == "u4"
    outcomes = {r.session_id: r.outcome for r in sessions.session_outcomes(df).collect()}
    assert outcomes == {"A": "browsing_only", "B": "browsing_only", "C": "cart_abandoned", "D": "browsing_only"}


def test_price_orders_edges(spark):
    rows = [("p1", "o1", Decimal("49.99"), Decimal("63.99")),   # 49.99 + 4.00 tax + 10.00 shipping
            ("p2", "o2", Decimal("50.00"), Decimal("54.00")),   # free shipping from 50.00
            ("p3", "o3", Decimal("10.06"), Decimal("20.86")),   # tax 0.8048 rounds to 0.80
            ("p4", "o4", None, Decimal("1.00"))]
    df = spark.createDataFrame(rows, "event_id string, order_id string, subtotal decimal(10,2), "
                                     "total_amount decimal(10,2)").withColumn("event_type", F.lit("purchase"))
    got = {r.event_id: r for r in orders.price_orders(df).collect()}
    assert got["p1"].total == Decimal("63.99") and got["p1"].total_matches
    assert got["p2"].shipping == Decimal("0.00") and got["p2"].total_matches
    assert got["p3"].tax == Decimal("0.80") and got["p3"].total_matches
    assert got["p4"].total is None and got["p4"].total_matches is None
