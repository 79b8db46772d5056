"""Structured Streaming versions of the exports and running counts."""
