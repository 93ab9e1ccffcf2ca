"""Sinks for load jobs: partitioned Parquet tables and message logs."""
