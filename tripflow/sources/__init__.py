"""Readers and writers: message logs, Parquet stores and JDBC tables."""
