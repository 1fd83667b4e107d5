"""Incremental jobs over landed files as they arrive (Structured Streaming)."""
