"""Readers and writers: stored Parquet tables, CSV folders, JDBC databases and the page fetcher."""
