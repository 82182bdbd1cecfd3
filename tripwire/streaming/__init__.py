"""Continuous and incremental detection on Structured Streaming."""
