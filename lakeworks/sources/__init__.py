"""Readers and writers: Parquet, CSV, catalog tables, external tables, JDBC."""
