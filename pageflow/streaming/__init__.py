"""Structured Streaming versions of the ingest, cleaning and per-station jobs."""
