"""Continuous versions of the pipeline over a landing folder (Structured Streaming)."""
