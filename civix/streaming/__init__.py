"""Structured Streaming jobs: the incremental extract and the history ingest."""
