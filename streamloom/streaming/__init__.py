"""Structured Streaming: micro-batch runners, the ingest jobs and streaming aggregations."""
