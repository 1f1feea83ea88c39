"""The clean event table and the nightly sales, on the odd tables and on rows made up here."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clickflow.config import run_folder
from clickflow.operators import funnels
from clickflow.operators.events import event_date, stored_events
from clickflow.plans import event_table, over_tables, sales
from clickflow.sources.tables import event_messages, shop_events, table_path
from tests.compare import assert_same

DAY = dt.date(2026, 3, 13)


@pytest.fixture(scope="module")
def odd_rows(data_root) -> str:
    """The odd tables with all their rows, copies that differ included."""
    return os.path.join(data_root, "odd")


def _same(a, b):
    columns = a.columns
    a, b = (t.select(columns).checkpoint() for t in (a, b))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


CLEAN_EVENTS_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, * EXCLUDE (copy_no) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, {others}) AS copy_no FROM shop_events)
WHERE copy_no = 1
"""


def test_clean_table_matches_one_pass_over_all_rows(spark, odd_rows):
    names = [c for c in shop_events(spark, odd_rows).columns if c not in ("event_id", "ingested_at")]
    keys = [k for c in names for k in (["location.city", "location.country"] if c == "location" else [c])]
    others = ", ".join(f"{k} ASC NULLS LAST" for k in keys)
    assert_same(over_tables.clean_event_table(spark, odd_rows), odd_rows, CLEAN_EVENTS_SQL.format(others=others))


def test_clean_table_ignores_row_order_and_repeated_loads(spark, odd_rows):
    events = shop_events(spark, odd_rows)
    runs = [run_folder(spark, "clean-test") for _ in range(2)]
    event_table.update_event_table(spark, runs[0], events)
    event_table.update_event_table(spark, runs[1], events.orderBy(F.desc("device"), F.xxhash64("event_id")))
    before = event_table.read_event_table(spark, runs[0])
    _same(before, event_table.read_event_table(spark, runs[1]))
    files = sorted(before.inputFiles())
    event_table.update_event_table(spark, runs[0], events.union(events))
    assert sorted(event_table.read_event_table(spark, runs[0]).inputFiles()) == files


def test_one_day_reports_read_one_date_and_shuffle_no_history(spark, odd_rows):
    table = run_folder(spark, "clean-report")
    event_table.update_event_table(spark, table, shop_events(spark, odd_rows))
    report = funnels.conversion_funnel(event_table.read_event_table(spark, table), DAY)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "hashpartitioning(event_id" not in plan
    assert "Window" not in plan and report.count() == 5
