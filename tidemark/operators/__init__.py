"""Operators: ingest, incremental merge, type-2 history and data quality."""
