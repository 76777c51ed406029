"""Readers and writers: Parquet tables by name, CSV, partitioned marts, JDBC."""
