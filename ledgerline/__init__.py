"""ledgerline: Spark jobs for account event streams, keyed stores and dated snapshots.

The package is a set of plain functions from DataFrames to DataFrames:

* ``functions``  - column expressions shared by the jobs (envelope split, time parsing,
  integer reading, exact rounding, payload field access).
* ``sources``    - readers and writers: the raw tables, snapshot text folders, JSON lines,
  topic-style sinks.
* ``operators``  - the transformations: ingest, login-age metrics, signup/login matching,
  snapshot accumulation and audits, keyed-store maintenance, delivery log, counts.
* ``streaming``  - Structured Streaming versions of the long-running jobs.
* ``plans``      - end-to-end jobs that take ``(spark, base_dir)`` and return a DataFrame.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
