"""Incremental loads with Structured Streaming and exactly-once appends."""
