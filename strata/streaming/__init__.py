"""Structured Streaming sinks and ingest jobs."""
