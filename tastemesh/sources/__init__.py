"""Readers and writers for CSV files, Parquet tables and tables that support upserts."""
