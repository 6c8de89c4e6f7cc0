"""Structured Streaming jobs: epoch-log monitoring and incremental image ingest."""
