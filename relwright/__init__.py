"""relwright: normalise nested records into relational tables and report on them with Spark.

Subpackages:

* ``sources``   – readers and writers (XML records, Parquet tables, JDBC, binary files).
* ``functions`` – column expressions (publication dates, address pattern, tag parsing).
* ``operators`` – reusable DataFrame operators (keep-first dedupe, dense ids, trimmed
  mean, integrity checks, table changes, connected components).
* ``plans``     – the jobs: publication loading, warehouse and reports, store analytics,
  catalogue rules, price changes and tag indexing.
* ``streaming`` – Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
