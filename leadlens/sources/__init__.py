"""Readers and writers for Parquet tables, CSV files, deliveries and reports."""
