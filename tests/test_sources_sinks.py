"""File sources and sinks, counters and idempotent metric sinks on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from clickflow.config import run_folder
from clickflow.sources import files, sinks
from clickflow.sources.tables import shop_events

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def _metric_rows(spark, rows):
    return spark.createDataFrame(rows, "window_start timestamp, metric_name string, value decimal(20,2), "
                                       "is_count boolean")


def test_snapshot_sink_upserts_and_retries_idempotently(spark):
    folder = run_folder(spark, "snapshot-sink")
    sink = sinks.snapshot_sink(folder, ttl_seconds=60)
    sink(_metric_rows(spark, [(T0, "revenue", Decimal("10.50"), False),
                              (T0, "purchase_count", Decimal("2"), True)]), 0)
    late = _metric_rows(spark, [(T0 - dt.timedelta(minutes=5), "revenue", Decimal("99.00"), False),
                                (T0 + dt.timedelta(minutes=1), "purchase_count", Decimal("1"), True),
                                (T0 + dt.timedelta(minutes=1), "avg_order_value", None, False)])
    sink(late, 1)
    sink(late, 1)  # a retried batch rewrites its own version
    got = {r.metric_key: (r.window_start, r.value_json) for r in sinks.read_snapshot(spark, folder).collect()}
    assert got == {
        "revenue": (T0, "10.50"),
        "purchase_count": (T0 + dt.timedelta(minutes=1), "1"),
        "avg_order_value": (T0 + dt.timedelta(minutes=1), "null"),
    }
    expiry = spark.read.parquet(f"{folder}/version=1").filter("metric_key = 'revenue'").collect()[0].expires_at
    assert expiry == T0 + dt.timedelta(seconds=60)


def test_history_sink_does_not_repeat_a_retried_batch(spark):
    folder = run_folder(spark, "history-sink")
    sink = sinks.history_sink(folder)
    rows = _metric_rows(spark, [(T0, "revenue", Decimal("1.00"), False), (T0, "avg_order_value", None, False)])
    sink(rows, 3)
    sink(rows, 3)
    assert spark.read.parquet(folder).count() == 1


def test_increment_counters(spark):
    counters = spark.createDataFrame([("views", 5), ("carts", 1)], "key string, value bigint")
    deltas = spark.createDataFrame([("views", 2), ("orders", None), ("views", None)], "key string, delta bigint")
    got = {r.key: r.value for r in sinks.increment_counters(counters, deltas).collect()}
    assert got == {"views": 8, "carts": 1, "orders": 1}


def test_union_topics_fills_missing_columns(spark):
    a = spark.createDataFrame([("e1", "x")], "event_id string, query string")
    b = spark.createDataFrame([("e2", 3)], "event_id string, quantity int")
    rows = {r.event_id: r for r in files.union_topics(a, b).collect()}
    assert rows["e1"].quantity is None and rows["e2"].query is None


def test_stamp_ingestion_with_fixed_time(spark):
    df = spark.createDataFrame([("e1",)], "event_id string")
    fixed = F.lit("2026-03-02 00:00:00").cast("timestamp")
    assert files.stamp_ingestion(df, now=fixed).collect()[0].ingested_at == dt.datetime(2026, 3, 2)


def test_filters_keep_exact_types_and_present_values(spark, odd_folder):
    from clickflow.operators.events import filter_event_type, filter_present
    events = shop_events(spark, odd_folder)
    views = filter_event_type(events, "product_view")
    assert views.filter(F.col("event_type") != "product_view").count() == 0
    assert views.count() == events.filter("event_type = 'product_view'").count()
    users = filter_present(events, "user_id")
    assert users.count() == events.filter("user_id IS NOT NULL AND user_id <> ''").count()


def test_export_tables_and_views(spark, odd_folder):
    from clickflow.sources.tables import TABLES, register_views, table_path
    target = run_folder(spark, "export-tables")
    written = files.export_tables(spark, {t: table_path(odd_folder, t) for t in TABLES}, target, fmt="json")
    assert len(written) == len(TABLES)
    assert spark.read.json(f"{target}/catalog_products").count() == \
        spark.read.parquet(table_path(odd_folder, "catalog_products")).count()
    register_views(spark, odd_folder)
    assert spark.sql("SELECT count(*) FROM shop_users").collect()[0][0] == \
        spark.read.parquet(table_path(odd_folder, "shop_users")).count()
