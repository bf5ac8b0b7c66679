"""Readers and writers for source files, Parquet tables, keyed tables and databases."""
