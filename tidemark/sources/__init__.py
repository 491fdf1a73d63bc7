"""Readers and writers: Parquet tables, CSV, JDBC range reads, message sinks and table folders."""
