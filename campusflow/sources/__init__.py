"""Readers for the raw sources: declared schemas, Parquet tables, the remote
page log, JDBC queries and the paged REST table."""
