"""Readers for Parquet tables, the landing directory, zip archives, CSV files and index pages."""
