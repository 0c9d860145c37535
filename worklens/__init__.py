"""worklens: work-item analytics and batch/stream ETL on Apache Spark.

The library reads project-tracking tables (work items, their change
batches, a per-item summary, raw text exports, managers and ranks), slices
them by day, date range or hour, joins them, derives the current state of
every work item, and computes project KPIs. Results can be appended to a
table, replace it, be merged into it without duplicates or be upserted by
work-item id. Every transform is a lazy DataFrame function built from
Spark's own operators, so Catalyst prunes columns, pushes filters into the
scan and plans the shuffles.

Layout:

* ``worklens.sources``    - table schemas, readers (Parquet, JDBC, retry), sinks.
* ``worklens.functions``  - column expressions: time slices, raw-text
  conversions, row canonicalisation.
* ``worklens.operators``  - DataFrame -> DataFrame transforms.
* ``worklens.plans``      - batch jobs: read tables, transform, write.
* ``worklens.streaming``  - Structured Streaming jobs.
"""

__version__ = "0.1.0"
