"""Readers and writers: parquet tables, listing pages, JSON snapshots, releases of tables."""
