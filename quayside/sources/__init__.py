"""Readers and writers: Parquet tables, delimited files, archives, pages, JDBC, lake."""
