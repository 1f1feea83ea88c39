"""Cases where values were once lost or misread.  All rows and messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from clickflow.config import run_folder
from clickflow.operators import  quality
from clickflow.operators.events import stored_events
from clickflow.sources.files import write_event_table
from clickflow.sources.tables import catalog_products, shop_events

NOON = dt.datetime(2026, 3, 10, 12)
MESSAGE = "topic string, partition int, offset long, kafka_timestamp timestamp, key binary, value binary"


def _messages(spark, *values):
    rows = [("purchases", 0, i, NOON, None, v.encode() if isinstance(v, str) else json.dumps(v).encode())
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE)


def _event(**fields):
    return {"event_id": "e1", "timestamp": "2026-03-10T11:00:00", "event_type": "purchase", "session_id": "s",
            "user_id": "u", **fields}


def test_a_value_that_moves_between_nested_fields_is_another_payload(spark):
    rows = [("e", ("X", None), NOON), ("e", (None, "X"), NOON), ("e", ("X", None), NOON)]
    table = spark.createDataFrame(rows, "event_id string, location struct<city:string,country:string>, ingested_at timestamp")
    assert quality.duplicate_event_report(table).first().distinct_payloads == 2


def test_whole_row_order_does_not_depend_on_input_order(spark):
    rows = [("e", NOON, d, "p", 1, "u", (c, None)) for d in ("a", None) for c in ("X", "Y", None)]
    kind = "event_id string, ingested_at timestamp, device string, product_id string, session_duration_seconds int, user_id string, location struct<city:string,country:string>"
    picks = {stored_events(spark.createDataFrame(order, kind), whole_rows=True).first().location.city
             for order in (rows, rows[::-1], rows[2:] + rows[:2])}
    assert len(picks) == 1


def test_a_busy_day_is_written_by_several_tasks(spark, sf0001):
    path = f"{run_folder(spark, 'day-test')}/events"
    day = shop_events(spark, sf0001).where(F.to_date("event_time") == "2026-03-10")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_event_table(day, path)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert spark.read.parquet(path).select(F.input_file_name()).distinct().count() > 1
