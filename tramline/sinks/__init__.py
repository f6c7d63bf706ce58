"""Sinks: partitioned Parquet tables with catalog entries, JDBC and console."""
