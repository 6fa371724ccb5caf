"""Structured Streaming jobs: file-stream ingest and continuously maintained daily marts."""
