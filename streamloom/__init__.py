"""streamloom: turn keyed JSON message streams into clean relational tables with Spark.

The same DataFrame transforms run on a batch read of a topic and on a
Structured Streaming read of it. Modules:

- ``functions``: column-level helpers (message identity, keys, JSON, parsing).
- ``sources`` / ``sinks``: topics, CSV files, HTTP fetches, Parquet and JDBC tables.
- ``operators``: document splitting, table constraints, views, latest-state merges.
- ``streaming``: micro-batch runners, idempotent writes and streaming aggregations.
- ``plans``: the end-to-end jobs and reports, each a function of ``(spark, data_dir)``.
"""

__all__ = ["session", "specs", "domains"]
