"""DataFrame operators of the ingest, warehouse, reporting and quality jobs."""
