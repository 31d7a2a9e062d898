"""careline: raw intensive-care records to analysis-ready tables with PySpark.

Subpackages:

* ``functions`` - column expressions (measurement text, unit conversion, clock buckets, join keys)
* ``operators`` - DataFrame-to-DataFrame transforms (extraction, cohort, cleaning, aggregates,
  reports, quarantines)
* ``sources`` - declared-schema readers, rule files, CSV export and stored tables
* ``plans`` - batch jobs and batch-logged incremental upkeep
* ``streaming`` - Structured Streaming ingest and stream-maintained aggregates
* ``queries`` - every ready-made query as a function of ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
