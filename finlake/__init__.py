"""finlake: a configuration-driven finance data loader and analytics library on Apache Spark.

Raw landings (CSV, JSON lines, Parquet) are loaded into append-only raw tables with lineage
columns, checked against data-quality rules kept in a control table, cleansed and upserted into
current-state tables, and rolled up into ledger, payables, receivables and treasury reports.
Every job is a DataFrame (or Structured Streaming) plan, so Catalyst prunes columns, pushes
filters into the Parquet scan and plans the shuffles.

Layout:
  functions/  column expressions (text cleaning, strict casts, JSON checks, dates)
  operators/  reusable DataFrame transforms (latest row per key, upsert, SCD2, DQ, layout)
  sources/    reading tables and landings, writing raw tables with schema evolution
  plans/      one job per report or load, taking (spark, tables_root)
  streaming/  Structured Streaming jobs with checkpointed state
"""

__version__ = "0.1.0"
