"""Readers for Parquet tables, CSV files, catalog tables and small JSON documents."""
