"""Readers and writers: CSV, Parquet, catalog tables, JSON documents."""
