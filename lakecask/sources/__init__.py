"""Readers and writers: Parquet tables, raw JSON landing, catalog tables and the API source."""
