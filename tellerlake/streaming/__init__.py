"""Structured Streaming jobs that ingest messages and incrementally update tables from the events."""
