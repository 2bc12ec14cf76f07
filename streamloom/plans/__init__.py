"""End-to-end jobs and reports.

Each public job or report is a function of ``(spark, data_dir)``, where
``data_dir`` holds the topic tables as ``<name>.parquet``. Modules named
``*_sql`` hold DuckDB SQL that states the expected result of a query over the
same tables, used by the tests to check the Spark results row for row.
"""
