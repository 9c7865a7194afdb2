"""Structured Streaming forms of the loaders and summaries."""
