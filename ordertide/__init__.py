"""Sales-order ETL on Spark.

Reads raw sales CSV files in batch or as they arrive, conforms them to a typed schema with exact
decimal amounts, writes a curated Parquet snapshot, upserts the rows by key into Spark catalog or
JDBC tables, and refreshes revenue, cost, profit, units and order-count roll-ups.

Layout:

- ``ordertide.schema``      column specs and declared table types
- ``ordertide.functions``   column expressions: lenient casts, date years, width checks, text keys
- ``ordertide.operators``   DataFrame -> DataFrame steps: conform, guards, summarize, upsert, reports
- ``ordertide.sources``     raw-zone CSV, Parquet, catalog tables and JDBC reads and writes
- ``ordertide.plans``       the jobs: load, roll-up refreshes, the full run, table reports
- ``ordertide.streaming``   arrival-driven loading and the notification log
"""

__version__ = "0.1.0"
