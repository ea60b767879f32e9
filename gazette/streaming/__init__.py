"""Incremental jobs over a landing folder (Structured Streaming)."""
