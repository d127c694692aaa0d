"""Readers and writers for Parquet tables, CSV extracts, a JDBC database and scratch storage."""
