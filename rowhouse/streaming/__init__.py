"""Incremental ingest of landing lines with Structured Streaming."""
