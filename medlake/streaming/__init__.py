"""Structured Streaming jobs: continuous ingestion of extracts into the warehouse."""
