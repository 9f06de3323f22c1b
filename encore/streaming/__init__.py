"""Structured Streaming versions of the load and its live reports."""
