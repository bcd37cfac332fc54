"""Readers and writers: Parquet tables by name, delivered CSV files, CSV exports."""
