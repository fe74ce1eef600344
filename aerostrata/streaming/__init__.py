"""Structured Streaming jobs that ingest topics into bronze and incrementally update live tables."""
