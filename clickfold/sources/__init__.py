"""Readers and writers for Parquet tables, the statistics store, text dumps and databases."""
