"""Product sales per date, kept up to date by the nightly load of the broker backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.events import PURCHASE, event_date, in_dates, is_type, stored_events_where
from clickflow.operators.orders import order_lines
from clickflow.plans import history
from clickflow.plans.rollups import write_by_date

SALES = "metric_date date, product_id string, purchases long, units_sold long, total_revenue decimal(20,2), loaded_units long"


def product_sales(events: DataFrame) -> DataFrame:
    """Sales per date and product, of purchases with a flag ``is_loaded``; lines without a product are left out."""
    lines = order_lines(events, "is_loaded").filter(F.col("product_id").isNotNull())
    total = lambda value, kind: F.coalesce(F.sum(value), F.lit(0)).cast(kind)
    return lines.groupBy(event_date().alias("metric_date"), "product_id").agg(
        F.countDistinct("event_id").alias("purchases"),
        total(F.col("quantity"), "long").alias("units_sold"),
        total(F.col("price") * F.col("quantity"), "decimal(20,2)").alias("total_revenue"),
        total(F.when(F.col("is_loaded"), F.col("quantity")), "long").alias("loaded_units"))


def update_sales(spark: SparkSession, messages_path: str, events: DataFrame, folder: str) -> DataFrame:
    """Load the backlog beside the history ``events``, rebuild the sales of the dates it touched, and return them all.

    ``folder`` keeps the loaded events, the rejected messages, the sales table
    and what is needed to resume.  A date is rebuilt when it holds more loaded
    events than at its last rebuild, so a run that stopped after its load is
    made good by the next one, and a run without new messages changes nothing.
    """
    history.load_backlog(spark, messages_path, f"{folder}/events", f"{folder}/rejected", f"{folder}/checkpoint",
                         known_ids=events.select("event_id"))
    loaded = history.loaded_events(history.read_table_or_empty(spark, f"{folder}/events", history.LOADED_SCHEMA))
    counts = loaded.groupBy(event_date().alias("date")).agg(F.count("*").alias("events"))
    rebuilt = history.read_table_or_empty(spark, f"{folder}/rebuilt", counts.schema)
    # One row per calendar day.
    touched = counts.join(rebuilt, ["date", "events"], "left_anti").collect()
    sales = f"{folder}/sales"
    if touched:
        dates = [row["date"] for row in touched]
        bought = in_dates(min(dates), max(dates)) & event_date().isin(dates) & is_type(PURCHASE)
        old = stored_events_where(events, bought).withColumn("is_loaded", F.lit(False))
        new = loaded.filter(event_date().isin(dates)).withColumn("is_loaded", F.lit(True))
        write_by_date(product_sales(old.unionByName(new, allowMissingColumns=True)), sales)
        spark.createDataFrame(touched, counts.schema).write.mode("append").parquet(f"{folder}/rebuilt")
    names = [part.split()[0] for part in SALES.split(", ")]
    return history.read_table_or_empty(spark, sales, spark.createDataFrame([], SALES).schema).select(*names)
