"""Readers for the shop's Parquet tables.

Tables live as ``<folder>/<name>.parquet`` (a file or a folder of files).
Readers return lazy DataFrames: Catalyst prunes columns and pushes filters
into the scan, so callers select what they use and nothing more is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOP_EVENTS = "shop_events"
EVENT_MESSAGES = "event_messages"
CATALOG_PRODUCTS = "catalog_products"
SHOP_USERS = "shop_users"
METRIC_STORE = "metric_store"

TABLES = (SHOP_EVENTS, EVENT_MESSAGES, CATALOG_PRODUCTS, SHOP_USERS, METRIC_STORE)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def shop_events(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded event history, one row per delivered event (copies included)."""
    return read_table(spark, folder, SHOP_EVENTS)


def event_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw broker messages: topic, partition, offset, kafka_timestamp, key, value."""
    return read_table(spark, folder, EVENT_MESSAGES)


def catalog_products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CATALOG_PRODUCTS)


def shop_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SHOP_USERS)


def metric_store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, METRIC_STORE)


def register_views(spark: SparkSession, folder: str) -> None:
    """Expose every table as a temporary view under its own name."""
    for name in TABLES:
        read_table(spark, folder, name).createOrReplaceTempView(name)
