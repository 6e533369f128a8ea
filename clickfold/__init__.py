"""clickfold: clickstream facts and rule-based customer segments on Spark.

The package turns tracked shop events (product views, wishlist and cart changes,
checkouts, searches) into wide fact tables, matches them against saved segment
rules, and reports customer, revenue and behaviour figures. Every operator is a
DataFrame-in, DataFrame-out function built from Spark SQL expressions, so Catalyst
plans the work and nothing is collected to the driver.

Sub-packages:

- ``sources``: reading and writing tables (Parquet, JSON documents, JDBC).
- ``functions``: column expressions (calendar parts, names, URL parsing, ...).
- ``plans``: the batch jobs that build and refresh the fact tables.
- ``operators``: segments, KPIs, reports, catalog search, carts, envelopes, store.
- ``streaming``: Structured Streaming versions of ingestion, facts and counts.
- ``jobs``: one function per runnable report, taking ``(spark, table_dir)``.
"""

__version__ = "0.1.0"
