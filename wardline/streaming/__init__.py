"""Structured Streaming ingestion of feed files with the batch load's rules."""
