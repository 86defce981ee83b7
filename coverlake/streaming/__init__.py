"""Structured Streaming queries that update the layers incrementally."""
