"""Sinks: Parquet table folders and JDBC tables, both safe under replay."""
