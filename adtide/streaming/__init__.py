"""Structured Streaming jobs: incremental page decoding, event ingest, live reports."""
