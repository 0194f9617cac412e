"""Structured Streaming jobs: the speed layer, running counts and landing
ingest."""
