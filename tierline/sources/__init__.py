"""Readers and writers: Parquet tables, CSV files, JSON documents, JDBC, versioned tables."""
