"""Incremental jobs on the reading feed with Structured Streaming."""
