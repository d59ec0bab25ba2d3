"""Structured Streaming jobs: the recurring ingest of member file drops."""
