"""Structured Streaming loads that ingest files from a landing directory."""
