"""Structured Streaming jobs: reading ingest, daily close, incremental collection."""
