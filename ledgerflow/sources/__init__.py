"""Readers and writers at the edge: Parquet tables and CSV extracts."""
