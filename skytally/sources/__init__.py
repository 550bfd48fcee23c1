"""Readers and writers for Parquet directories, CSV files, the catalog and shared storage."""
