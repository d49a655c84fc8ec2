"""Readers and writers: Parquet table folders, CSV part folders, JDBC, text logs
and the session catalog."""
