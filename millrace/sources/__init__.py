"""Readers and writers: Parquet tables, text formats, catalog tables and JDBC."""
