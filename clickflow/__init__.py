"""clickflow: clickstream analytics for an online shop, built on Spark.

The library turns shopping events (session starts, searches, product views,
cart adds, checkouts, purchases, session ends) into the tables a shop's data
team reads: conversion funnels, revenue and active-user windows, product
rankings, cart abandonment, session and order checks, user cohorts and
hourly and daily rollups.  Every metric is one DataFrame function that runs on
batch tables and, where it makes sense, on Structured Streaming input.

Layout:

* ``sources``   - readers and writers (Parquet tables, JSON lines, broker
  messages, metric and leaderboard sinks).
* ``functions`` - column expressions shared by the operators (exact half-up
  rounding, labels, text normalisation).
* ``operators`` - ``DataFrame -> DataFrame`` metrics and checks.
* ``streaming`` - running the metrics as checkpointed streaming queries.
* ``plans``     - end-to-end jobs over a folder of tables (load, export,
  replay, rollup refresh, SQL views) and one entry per report.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
