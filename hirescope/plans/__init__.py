"""End-to-end plans: warehouse build and publish, ingest runs, nightly run."""
