"""Structured Streaming versions of the log and word jobs over a landing folder."""
