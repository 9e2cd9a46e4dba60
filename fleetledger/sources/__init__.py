"""Readers and writers for Parquet, CSV, catalog tables, SQL databases and scratch storage."""
