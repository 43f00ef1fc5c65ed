"""Scans and sources: stored tables, ingestion requests and fetched documents."""
