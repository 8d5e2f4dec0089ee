"""tideline: event-log analytics on Spark DataFrames and Structured Streaming.

The library turns raw, landed event logs (shop behaviour, ad clicks, app
marketing actions, orders, payment receipts, water-level sensor lines and free
text) into typed tables and analytics: keyed running aggregates, time and count
windows, watermark and lateness handling, timers and alerts, order-to-receipt
reconciliation and connector payloads.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so Catalyst plans, prunes and pushes down the work. Results
that depend on arrival order take an explicit unique ordering column (``seq``)
and never rely on the physical order of rows.
"""

__version__ = "0.1.0"
