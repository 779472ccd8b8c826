"""Incremental click jobs on Structured Streaming."""
