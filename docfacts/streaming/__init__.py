"""Structured Streaming jobs: incremental ingestion and running monitors."""
