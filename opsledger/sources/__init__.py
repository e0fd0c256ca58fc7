"""Readers: Parquet tables, text lines, CSV, JDBC and message topics."""
