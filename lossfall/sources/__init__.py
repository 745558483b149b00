"""Readers and writers: declared-schema table scans, CSV and Parquet sinks, JDBC."""
