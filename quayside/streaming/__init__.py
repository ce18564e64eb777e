"""Structured Streaming jobs: ingestion, de-duplication and running counts."""
