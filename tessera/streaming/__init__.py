"""Structured Streaming jobs: incremental LibSVM ingest and Gram maintenance."""
