"""End-to-end jobs: backlog load, export and replay round trips, rollup refresh,
SQL views, streaming jobs, and exact helpers on small rows built here."""

from __future__ import annotations

import datetime as dt
import os
import pathlib
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F
from clickflow.operators import funnels, sessions, windows
from clickflow.operators.events import stored_events
from clickflow.operators.ranking import global_rank
from clickflow.plans import over_tables, sql_views
from clickflow.sources.sinks import read_snapshot
from clickflow.sources.tables import event_messages, shop_events, table_path


def _same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_export_reads_back_the_same_rows(spark, odd_folder):
    back = over_tables.history_export(spark, odd_folder)
    flat = shop_events(spark, odd_folder).select(
        "event_id", "event_time", "event_type", "session_id", "user_id", "user_name", "user_segment", "device",
        F.col("location.city").alias("city"), F.col("location.country").alias("country"), "product_id",
        "product_name", "product_price", "product_category", "order_id", "total_amount", "payment_method",
        "session_duration_seconds", F.col("reason").alias("exit_reason"), "ingested_at")
    _same_rows(back, flat)


def test_rollup_refresh_rebuilds_touched_dates(spark, odd_folder):
    report = {r.rollup: r for r in over_tables.rollup_refresh(spark, odd_folder).collect()}
    assert set(report) >= {"daily_user_metrics", "daily_product_metrics", "daily_conversion_funnel",
                           "hourly_metrics", "top_products_daily", "user_cohorts"}
    assert all(r.rows > 0 for r in report.values())


def test_sql_table_function_equals_funnel(spark, odd_folder):
    stored = stored_events(shop_events(spark, odd_folder))
    sql_views.register_report_views(spark, stored)
    for day in ("2026-03-13", "2026-03-09", "2031-01-01"):
        got = spark.sql(f"SELECT * FROM calculate_conversion_rate(DATE'{day}')")
        _same_rows(got, funnels.conversion_funnel(stored, dt.date.fromisoformat(day)))


def test_late_event_drop_accounts_for_every_row(spark, odd_folder):
    row = over_tables.late_event_drop(spark, odd_folder).collect()[0]
    assert row.rows_read == shop_events(spark, odd_folder).count()
    assert row.rows_dropped_late > 0
    assert row.events_in_windows + row.rows_dropped_late <= row.rows_read


def test_global_rank_equals_row_number(spark):
    rows = [(f"u{i:03d}", i % 7, (i * 37) % 11) for i in range(200)] + [("z", None, 3)]
    df = spark.createDataFrame(rows, "user_id string, a int, b int")
    order = [F.col("a").asc_nulls_first(), F.col("b").desc(), F.col("user_id").asc()]
    got = global_rank(df, order, "r", partitions=5)
    want = df.withColumn("r", F.row_number().over(Window.orderBy(*order)).cast("long"))
    _same_rows(got.select("user_id", "r"), want.select("user_id", "r"))


def test_gap_sessions_split_only_beyond_the_gap(spark):
    base = dt.datetime(2026, 3, 2, 10, 0, 0)
    rows = [  # made up for the test: one busy account and one quiet one
        ("e1", "hot", "s1", base),
        ("e2", "hot", "s1", base + dt.timedelta(minutes=30)),                   # exactly 30 min: same session
        ("e3", "hot", "s2", base + dt.timedelta(minutes=60, microseconds=1)),   # just over: new session
        ("e4", "hot", "s2", base + dt.timedelta(minutes=60, seconds=30)),
        ("e5", "quiet", "s9", base),
        ("e6", "", "s9", base),                                                 # guest rows are left out
    ]
    df = spark.createDataFrame(rows, "event_id string, user_id string, session_id string, event_time timestamp")
    got = {(r.user_id, r.gap_no): (r.events, r.upstream_sessions)
           for r in sessions.gap_sessions(df).collect()}
    assert got == {("hot", 1): (2, 1), ("hot", 2): (2, 1), ("quiet", 1): (1, 1)}


def test_streaming_metrics_job_fills_every_output(spark, odd_folder):
    rows = {r.output: r.rows for r in over_tables.streaming_metrics_job(spark, odd_folder).collect()}
    assert set(rows) == {"active_users_per_minute", "revenue_per_minute", "running_top_products",
                         "running_type_counts", "metric_snapshot", "metric_history"}
    assert rows["running_top_products"] == 10 and rows["metric_snapshot"] == 5
    assert all(n > 0 for n in rows.values())
