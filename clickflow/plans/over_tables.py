"""Every job of the library as a function of (spark, folder of tables).

Each function reads the shop's tables from ``folder`` (``shop_events``,
``event_messages``, ``catalog_products``, ``shop_users``, ``metric_store``),
runs one report or job over all of their rows and returns the result as a
DataFrame.  Jobs that write (loads, exports, streaming outputs) write under
a fresh folder below the session's shared checkpoint folder and return what
they wrote, read back.  Default parameters (days, thresholds) are the ones
the shop's dashboards use.  Reading the tables applies the library's session
settings (UTC session time zone, adaptive execution), since dates and hours
are taken in UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.config import apply_defaults, run_folder
from clickflow.operators import (
    attribution, carts, checks, events as ev, funnels, messages, metrics, orders, products, quality, reports, rollups,
    sessions, traffic, uptime, users, windows,
)
from clickflow.functions.time import ts_literal
from clickflow.plans import event_table, history, sales, sql_views
from clickflow.plans import rollups as rollup_plan
from clickflow.sources import sinks, tables
from clickflow.streaming import jobs, live
from clickflow.streaming import metrics as stream_metrics
from clickflow.streaming.runner import file_stream


def _events(spark: SparkSession, folder: str) -> DataFrame:
    apply_defaults(spark)
    return tables.shop_events(spark, folder)


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    apply_defaults(spark)
    return tables.event_messages(spark, folder)


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return ev.stored_events(_events(spark, folder))


def _stored_in(spark: SparkSession, folder: str, first: dt.date, last: dt.date | None = None) -> DataFrame:
    return ev.stored_events_where(_events(spark, folder), ev.in_dates(first, last))


def _event_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    path = tables.table_path(folder, tables.SHOP_EVENTS)
    return file_stream(spark, path, _events(spark, folder).schema, files_per_trigger)


def _message_stream(spark: SparkSession, folder: str) -> DataFrame:
    path = tables.table_path(folder, tables.EVENT_MESSAGES)
    return file_stream(spark, path, _messages(spark, folder).schema)


# Ingestion and event projections.

def parse_events(spark, folder):
    """Decode each message whose value is a UTF-8 JSON object into typed event columns."""
    return messages.parse_events(_messages(spark, folder))


def rejected_messages(spark, folder):
    """Quarantine the messages that cannot be stored, each with its sorted reasons and the raw text."""
    path = f"{run_folder(spark, 'rejected_messages')}/quarantine"
    messages.rejected_messages(_messages(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def new_events(spark, folder):
    """Decoded messages whose event id is not stored yet; the first arrival wins."""
    return messages.new_events(_messages(spark, folder), _events(spark, folder))


def flatten_events(spark, folder):
    """The flat stored layout: location lifted to city and country, reason as exit_reason."""
    return ev.flatten_events(_events(spark, folder))


def route_events(spark, folder):
    """Attach the broker topic and message key of each event."""
    return ev.route_events(_events(spark, folder)).select("event_id", "event_type", "topic", "msg_key")


def enrich_events(spark, folder):
    """Attach user profile and catalogue attributes with left joins."""
    joined = ev.enrich_events(_events(spark, folder), tables.shop_users(spark, folder),
                              tables.catalog_products(spark, folder))
    return joined.select("event_id", "user_id", "product_id", "join_date", "email", "profile_segment",
                         "catalog_name", "catalog_category", "catalog_price", "stock")


def fill_defaults(spark, folder):
    """Live-consumer defaults: type ``unknown``, product ``Unknown``, amount 0.00."""
    return ev.fill_defaults(_events(spark, folder))


def recent_events(spark, folder, as_of=dt.datetime(2026, 3, 13, 19, 30, 0)):
    """Events of the five minutes up to ``as_of``, both ends included."""
    return ev.filter_recent(_events(spark, folder), as_of).select(
        "event_id", "event_time", "event_type", "user_id")


def delivery_stats(spark, folder):
    """Per topic: messages, empty payloads, payload megabytes and messages per second."""
    return messages.delivery_stats(_messages(spark, folder))


def history_load(spark, folder):
    """Drain the message backlog into a new event table; return the appended rows."""
    run = run_folder(spark, "history_load")
    table = f"{run}/events"
    history.load_backlog(spark, tables.table_path(folder, tables.EVENT_MESSAGES), table,
                         f"{run}/quarantine", f"{run}/checkpoint",
                         known_ids=_events(spark, folder).select("event_id"))
    loaded = history.read_table_or_empty(spark, table, history.LOADED_SCHEMA)
    return loaded.select("event_id", "event_time", "event_type", "session_id", "user_id", "topic")


def history_export(spark, folder):
    """Export the event table as JSON lines and read the export back."""
    target = f"{run_folder(spark, 'history_export')}/export"
    history.export_history(_events(spark, folder), target)
    return history.read_export(spark, target)


def event_replay(spark, folder):
    """Broker messages for events: routed topic, key, and the event as JSON."""
    return history.replay_messages(_events(spark, folder))


# Reports and funnels.

def table_stats(spark, folder):
    """Events, distinct users and sessions, first and last event time."""
    return reports.table_stats(_stored(spark, folder))


def day_summary(spark, folder, day=dt.date(2026, 3, 13)):
    """One day's users, sessions, events, purchases and revenue."""
    return reports.day_summary(_stored_in(spark, folder, day, day), day)


def daily_trend(spark, folder, as_of=dt.date(2026, 3, 15), days: int = 7):
    """Per date since ``as_of - days`` (no upper bound): users, sessions, purchases, revenue."""
    return reports.daily_trend(_stored_in(spark, folder, as_of - dt.timedelta(days)), as_of, days)


def conversion_funnel(spark, folder, day=dt.date(2026, 3, 13)):
    """The five-stage funnel of one day, as percent of session starts."""
    return funnels.conversion_funnel(_stored_in(spark, folder, day, day), day)


def hourly_traffic(spark, folder, day=dt.date(2026, 3, 9)):
    """Events and distinct users per hour of one day; empty hours have no row."""
    return reports.hourly_traffic(_stored_in(spark, folder, day, day), day)


def event_type_breakdown(spark, folder):
    """Count, percent of all events and display label per event type."""
    return reports.event_type_breakdown(_stored(spark, folder))


def daily_event_volume(spark, folder):
    """Events and session starts per date, with the overall totals on every row."""
    return reports.daily_event_volume(_stored(spark, folder))


def view_conversion(spark, folder):
    """Purchases per hundred product views; views are floored at one."""
    return funnels.view_conversion(_stored(spark, folder))


def funnel_all_time(spark, folder):
    """Dashboard funnel over all events; every stage is 100.00 when there are no session starts."""
    return funnels.funnel_all_time(_stored(spark, folder))


def funnel_dropoff(spark, folder):
    """Converted and dropped percent between successive stages (view, cart, checkout, purchase)."""
    return funnels.funnel_dropoff(_stored(spark, folder))


def conversion_vs_target(spark, folder):
    """Purchases per hundred session starts (0.00 without sessions) and whether it meets ``target``."""
    return funnels.conversion_vs_target(_stored(spark, folder))


def purchase_funnel(spark, folder):
    """Four stages without views: percent of sessions and drop from the previous stage."""
    return funnels.purchase_funnel(_stored(spark, folder))


def top_viewed_products(spark, folder):
    """The k product names with most product views, ties by name."""
    return reports.top_viewed_products(_stored(spark, folder))


def top_products(spark, folder):
    """The stored top-products report: (name, category) groups of any event type by row count."""
    return reports.top_products(_stored(spark, folder))


def top_users_by_revenue(spark, folder):
    """The k (user_id, user_name) groups with most purchase revenue; all-NULL revenue ranks last."""
    return reports.top_users_by_revenue(_stored(spark, folder))


def sql_report_views(spark, folder):
    """Register the report views and the funnel table function; query the function."""
    sql_views.register_report_views(spark, _stored(spark, folder))
    return spark.sql("SELECT * FROM calculate_conversion_rate(DATE'2026-03-13')")


# Rollups.

def daily_user_metrics(spark, folder):
    """Per date and user: sessions, events, views, cart adds, purchases, durations, revenue."""
    return _written_by_date(spark, "daily_user_metrics", rollups.daily_user_metrics(_stored(spark, folder)))


def daily_product_metrics(spark, folder):
    """Per date and product: viewers, views, cart adds, order-line sales, revenue and rates."""
    return _written_by_date(spark, "daily_product_metrics", rollups.daily_product_metrics(
        _stored(spark, folder), tables.catalog_products(spark, folder)))


def user_cohorts(spark, folder):
    """Per non-empty user: cohort date, first purchase, lifetime totals, last activity, activity flag."""
    return rollups.user_cohorts(_stored(spark, folder))


def daily_conversion_funnel(spark, folder):
    """Per date: stage counts, rates over session starts, step drops, revenue and order value."""
    return _written_by_date(spark, "daily_conversion_funnel", rollups.daily_conversion_funnel(_stored(spark, folder)))


def hourly_metrics(spark, folder):
    """Per clock hour with events: counts, distinct users and sessions, revenue, events per second."""
    return _hourly_table(spark, _stored(spark, folder))


def session_funnel_by_device(spark, folder):
    """Per session date and device: sessions reaching each stage, counted by session."""
    return funnels.session_funnel_by_device(_stored(spark, folder))


def _written_by_date(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Write a rollup by date partition, then read the written table back."""
    path = f"{run_folder(spark, name)}/{name}"
    rollup_plan.write_by_date(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def _hourly_table(spark: SparkSession, stored: DataFrame) -> DataFrame:
    hourly = rollups.hourly_metrics(stored)
    dated = hourly.withColumn("metric_date", F.to_date("metric_timestamp"))
    return _written_by_date(spark, "hourly_metrics", dated).select(hourly.columns)


def hourly_rollup_reconciliation(spark, folder):
    """Per date: the written hourly rollup's totals against fresh counts, flagging dates that differ."""
    stored = _stored(spark, folder)
    return rollups.hourly_rollup_reconciliation(_hourly_table(spark, stored), stored)


def top_products_daily(spark, folder):
    """Per date, the k products with most views (ties by product id) from the product rollup."""
    return _written_by_date(spark, "top_products_daily", rollups.top_products_daily(
        rollups.daily_product_metrics(_stored(spark, folder), tables.catalog_products(spark, folder))))


def rollup_refresh(spark, folder, late_seconds: int = 4200, refreshed_at=None):
    """Load the backlog, then rebuild the rollups for dates touched by new or late events.

    Late events count when they were loaded since ``refreshed_at``, the time
    of the last refresh; by default the start of the last day of loads.
    """
    run = run_folder(spark, "rollup_refresh")
    table = f"{run}/events"
    known = _events(spark, folder)
    history.load_backlog(spark, tables.table_path(folder, tables.EVENT_MESSAGES), table,
                         f"{run}/quarantine", f"{run}/checkpoint", known_ids=known.select("event_id"))
    loaded = history.read_table_or_empty(spark, table, history.LOADED_SCHEMA)
    stored = history.one_row_per_event(known, ev.stored_events)
    if refreshed_at is None:
        refreshed_at = known.agg(F.date_trunc("day", F.max("ingested_at"))).first()[0]
    late = stored.filter(
        (F.col("ingested_at") >= F.lit(refreshed_at))
        & (F.unix_micros("ingested_at") - F.unix_micros("event_time") > late_seconds * 1_000_000))
    changes = loaded.select("event_time", "user_id").unionByName(late.select("event_time", "user_id"))
    everything = stored.unionByName(history.loaded_events(loaded), allowMissingColumns=True)
    return rollup_plan.refresh_rollups(spark, everything, tables.catalog_products(spark, folder),
                                       changes, f"{run}/rollups")


def backlog_load_audit(spark, folder):
    """Account for every message of a load: rejected, repeated, already stored or loaded, and missing offsets."""
    return messages.load_audit(_messages(spark, folder), _events(spark, folder))


def restated_daily_figures(spark, folder):
    """Per date: the figures known the next morning beside today's, to show what late events changed."""
    return quality.restated_daily_figures(_stored(spark, folder))


def stock_cover(spark, folder):
    """Per catalogue product: how many days its stock lasts at last week's rate of sale."""
    return products.stock_cover(_stored_in(spark, folder, dt.date(2026, 3, 9), dt.date(2026, 3, 15)),
                                tables.catalog_products(spark, folder))


def purchase_attribution(spark, folder):
    """Credit each purchase to the outside source that last brought its user to the shop."""
    return attribution.purchase_attribution(_stored(spark, folder))


def abandoned_cart_reminders(spark, folder):
    """Users who left products in a cart and bought nothing since, with mail address and cart."""
    return carts.abandoned_cart_reminders(_stored(spark, folder), tables.shop_users(spark, folder))


def data_quality_report(spark, folder):
    """Check the event history, keep the ids of failing rows in a table, and count them per check."""
    events, path = _events(spark, folder), f"{run_folder(spark, 'data_quality')}/failures"
    checks.failing_rows(events, tables.shop_users(spark, folder), tables.catalog_products(spark, folder)).write.parquet(path)
    return checks.data_quality_report(events, spark.read.parquet(path))


def live_metric_uptime(spark, folder):
    """Per live metric, how long it had a current value, and its gaps."""
    apply_defaults(spark)
    return uptime.live_metric_uptime(tables.metric_store(spark, folder))


def nightly_sales_update(spark, folder):
    """Load the backlog with all event fields, then rebuild product sales for the dates it touched."""
    return sales.update_sales(spark, tables.table_path(folder, tables.EVENT_MESSAGES), _events(spark, folder),
                              run_folder(spark, "nightly_sales"))


def clean_event_table(spark, folder, second_load=dt.datetime(2026, 3, 14)):
    """Build the clean event table from the loads before ``second_load``, then bring it up to date with the rest."""
    events, table = _events(spark, folder), f"{run_folder(spark, 'clean_events')}/events"
    is_first = F.coalesce(F.col("ingested_at") < ts_literal(second_load), F.lit(False))
    for load in (events.filter(is_first), events.filter(~is_first)):
        event_table.update_event_table(spark, table, load)
    return event_table.read_event_table(spark, table).select("event_date", *events.columns)


# Sessions, orders and users.

def session_summary(spark, folder):
    """Per session: user of its earliest event, event count, duration, exit reason, pages viewed."""
    return sessions.session_summary(_stored(spark, folder))


def session_outcomes(spark, folder):
    """Label each session by the furthest stage it reached."""
    return sessions.session_outcomes(_stored(spark, folder))


def session_integrity_check(spark, folder):
    """Sessions whose events break the journey's shape, with the sorted list of problems."""
    return sessions.session_integrity_check(_stored(spark, folder))


def time_to_purchase(spark, folder):
    """Per purchase day: how long purchasing sessions took from their first event to the purchase."""
    return sessions.time_to_purchase(_stored(spark, folder))


def gap_sessions(spark, folder):
    """Re-split each user's activity into sessions at inactivity gaps over ``gap_minutes``."""
    return sessions.gap_sessions(_stored(spark, folder))


def segment_device_conversion(spark, folder):
    """Per session date, user segment and device (of the session's earliest event): conversion."""
    return sessions.segment_device_conversion(_stored(spark, folder))


def referrer_conversion(spark, folder):
    """Sessions, purchasing sessions, conversion and revenue by referrer and landing page."""
    return sessions.referrer_conversion(_stored(spark, folder))


def checkout_abandonment_report(spark, folder):
    """Abandoned checkouts by abandonment stage and the shipping method last chosen in the session."""
    return sessions.checkout_abandonment_report(_stored(spark, folder))


def session_entry_paths(spark, folder):
    """The most common openings of a session (first three event types) with their conversion."""
    return sessions.session_entry_paths(_stored(spark, folder))


def checkout_shipping_conversion(spark, folder):
    """Per shipping method chosen at a session's latest checkout: sessions, purchases, revenue."""
    return sessions.checkout_shipping_conversion(_stored(spark, folder))


def order_lines(spark, folder):
    """One row per purchased item with ``line_subtotal = round(price * quantity, 2)``."""
    return orders.order_lines(_stored(spark, folder)).drop("event_time")


def cart_value(spark, folder):
    """Per order: ``round(sum(price * quantity), 2)``, number of lines and the sorted items."""
    return orders.cart_value(orders.order_lines(_stored(spark, folder)))


def price_orders(spark, folder):
    """Recompute tax, shipping and total from each purchase's subtotal."""
    return orders.price_orders(_stored(spark, folder))


def order_reconciliation(spark, folder):
    """Check items, subtotal, total and the session-end order value against each other."""
    return orders.order_reconciliation(_stored(spark, folder))


def category_revenue_daily(spark, folder):
    """Per purchase date and catalogue category: orders, units and revenue from lines."""
    return orders.category_revenue_daily(_stored(spark, folder), tables.catalog_products(spark, folder))


def payment_method_mix(spark, folder):
    """Per day and payment method: orders, revenue, share of the day's revenue, discounted orders."""
    return orders.payment_method_mix(_stored(spark, folder))


def product_affinity_lift(spark, folder):
    """Co-purchased pairs with their lift over independent buying."""
    return orders.product_affinity_lift(_stored(spark, folder))


def basket_size_distribution(spark, folder):
    """Per purchase date and basket size: orders, units and share of the day's orders."""
    return orders.basket_size_distribution(_stored(spark, folder))


def co_purchased_products(spark, folder):
    """Pairs of products bought in the same order, with order counts and support."""
    return orders.co_purchased_products(_stored(spark, folder))


def user_rfm(spark, folder):
    """Recency, frequency and monetary value per purchasing user, with quintile scores."""
    return users.user_rfm(_stored(spark, folder))


def repeat_purchase_interval(spark, folder):
    """Per week of first purchase: repeat buyers, their purchases and the mean days between purchases."""
    return users.repeat_purchase_interval(_stored(spark, folder))


def weekly_retention(spark, folder):
    """Share of each first-activity week's users active in each later week (weeks start Monday)."""
    return users.weekly_retention(_stored(spark, folder))


def new_vs_returning_users(spark, folder):
    """Per date: active users split into first-day and returning users, and purchasing users."""
    return users.new_vs_returning_users(_stored(spark, folder))


# Quality, products and traffic.

def duplicate_event_report(spark, folder):
    """Event ids loaded more than once: copies, distinct payloads, first and last load time."""
    return quality.duplicate_event_report(_events(spark, folder))


def late_arrival_report(spark, folder):
    """Per event date: events, late arrivals (over 70 minutes, over a day), early stamps, max delay."""
    return quality.late_arrival_report(_stored(spark, folder))


def orphan_references(spark, folder):
    """User and product ids on events that the profile or catalogue tables do not know."""
    return quality.orphan_references(_stored(spark, folder), tables.shop_users(spark, folder),
                                     tables.catalog_products(spark, folder))


def product_price_drift(spark, folder):
    """Per catalogue product: shown prices on views and cart adds against the catalogue price."""
    return quality.product_price_drift(_stored(spark, folder), tables.catalog_products(spark, folder))


def product_dwell_time(spark, folder):
    """Per viewed product: views, mean and maximum time on page, mean rating shown."""
    return products.product_dwell_time(_stored(spark, folder))


def search_terms_report(spark, folder):
    """Search terms after trimming, collapsing spaces and lower-casing, with purchase follow-through."""
    return products.search_terms_report(_stored(spark, folder))


def approx_daily_users(spark, folder):
    """Per date: HyperLogLog++ estimates of distinct users and sessions."""
    return traffic.approx_daily_users(_events(spark, folder))


def approx_product_reach(spark, folder):
    """Per viewed product: exact views and an estimate of distinct viewers (HyperLogLog++)."""
    return products.approx_product_reach(_events(spark, folder))


def volume_anomalies_filled(spark, folder):
    """Every hour of the range with its volume; hours under ``low`` or over ``high`` are flagged."""
    return traffic.volume_anomalies_filled(_stored(spark, folder))


def traffic_baseline_anomalies(spark, folder):
    """Hours whose volume departs from the usual volume of the same hour of day."""
    return traffic.traffic_baseline_anomalies(_stored(spark, folder))


# Windows, live metrics and the metric store.

def cart_abandonment(spark, folder):
    """Per window: sessions adding to cart, sessions purchasing, ``100 * (carts - purchases) / carts``."""
    return windows.cart_abandonment(_stored(spark, folder))


def current_revenue(spark, folder):
    """Purchase revenue of the one-minute window holding ``as_of`` (0.00 when it has none)."""
    return windows.current_revenue(_events(spark, folder))


def metric_snapshot_upsert(spark, folder):
    """Per metric, the value of its newest window: a late older window never replaces a newer one."""
    store = run_folder(spark, "metric_snapshot")
    sinks.snapshot_sink(store)(metrics.minute_metrics(_events(spark, folder)), 0)
    return sinks.read_snapshot(spark, store).select("metric_key", "window_start", "value_json")


def metric_history(spark, folder):
    """One (window_start, metric_name, metric_value) row per window and non-NULL metric."""
    store = run_folder(spark, "metric_history")
    sinks.history_sink(store)(metrics.minute_metrics(_events(spark, folder)), 0)
    return spark.read.parquet(store).select("window_start", "metric_name", "metric_value")


def metric_lookup(spark, folder):
    """The dashboard's view of the metric store at a time, with defaults for unusable keys."""
    apply_defaults(spark)
    return metrics.metric_lookup(tables.metric_store(spark, folder))


def _streamed(name, fn, spark, folder, columns=None):
    result = fn(_event_stream(spark, folder), run_folder(spark, name))
    return result.select(*columns) if columns else result


def active_users_per_minute(spark, folder):
    """Streamed: per one-minute window, distinct users and events (no row dropped as late)."""
    return _streamed("active_users_per_minute", stream_metrics.active_users_per_minute, spark, folder,
                     ["window_start", "window_end", "active_users", "total_events"])


def revenue_per_minute(spark, folder):
    """Streamed: per one-minute window of purchases, revenue, count and mean order value."""
    return _streamed("revenue_per_minute", stream_metrics.revenue_per_minute, spark, folder)


def event_rate(spark, folder):
    """Streamed: per ten-second window, events, distinct users and events per second."""
    return _streamed("event_rate", stream_metrics.event_rate, spark, folder,
                     ["window_start", "window_end", "event_count", "unique_users", "events_per_second"])


def cart_purchase_sessions(spark, folder):
    """Streamed: per five-minute window, distinct sessions adding to cart and purchasing."""
    return _streamed("cart_purchase_sessions", stream_metrics.cart_purchase_sessions, spark, folder,
                     ["window_start", "window_end", "cart_sessions", "purchase_sessions"])


def volume_anomalies(spark, folder):
    """Streamed: one-minute windows with under 10 or over 10,000 events."""
    return _streamed("volume_anomalies", stream_metrics.volume_anomalies, spark, folder,
                     ["window_start", "window_end", "event_count", "user_count", "kind"])


def trending_products(spark, folder):
    """Streamed: top ten products by views in five-minute windows sliding by one minute."""
    return _streamed("trending_products", stream_metrics.trending_products, spark, folder)


def running_top_products(spark, folder):
    """Streamed: cumulative top ten product view groups; the leaderboard is replaced per trigger."""
    return _streamed("running_top_products", stream_metrics.running_top_products, spark, folder)


def running_type_counts(spark, folder):
    """Streamed: cumulative events per event type (missing types as ``unknown``)."""
    return _streamed("running_type_counts", stream_metrics.running_type_counts, spark, folder)


def running_users(spark, folder):
    """Streamed: distinct non-empty users since the stream began."""
    return _streamed("running_users", stream_metrics.running_users, spark, folder)


def approx_running_users(spark, folder):
    """Streamed: estimated distinct non-empty users, with fixed-size state."""
    return _streamed("approx_running_users", stream_metrics.approx_running_users, spark, folder)


def running_rate(spark, folder):
    """Streamed: events, first and last event time, and the lifetime events per second."""
    return _streamed("running_rate", stream_metrics.running_rate, spark, folder)


def live_metrics_snapshot(spark, folder):
    """The dashboard row over the message stream; also published to a metric store."""
    run = run_folder(spark, "live_metrics_snapshot")
    outputs = live.run_live_queries(live.decoded_events(_message_stream(spark, folder)), f"{run}/queries")
    snapshot = live.live_snapshot(spark, outputs)
    last = spark.read.parquet(outputs["totals"][0]).agg(F.max("last_event")).collect()[0][0]
    if last is not None:
        live.publish(snapshot, f"{run}/metric_store", 0, last)
    return snapshot


def streaming_metrics_job(spark, folder):
    """Run the windowed live metrics as separate checkpointed outputs on one source."""
    run = run_folder(spark, "streaming_metrics_job")
    return jobs.streaming_metrics_job(spark, lambda: _event_stream(spark, folder), run)


def late_event_drop(spark, folder, files: int | None = None, rows_per_file: int = 1_000_000):
    """Replay events in arrival order, a file per trigger, behind a 10-second watermark.

    There are eight files at least, and more for more than ``rows_per_file`` rows each.
    """
    run = run_folder(spark, "late_event_drop")
    files = files or max(8, -(-_events(spark, folder).count() // rows_per_file))
    history.write_replay_files(_events(spark, folder), f"{run}/replay", files, order="ingested_at")
    stream = file_stream(spark, f"{run}/replay", _events(spark, folder).schema, files_per_trigger=1)
    return jobs.late_event_drop(stream, f"{run}/job")


def stream_dedup(spark, folder):
    """Drop redelivered events (same ``event_id``) that arrive within ``delay`` of each other."""
    run = run_folder(spark, "stream_dedup")
    return jobs.stream_dedup(live.decoded_events(_message_stream(spark, folder)), run)
