"""Structured Streaming ingest of the feeds and live maintenance of sets and ratios."""
