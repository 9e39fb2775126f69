"""Structured Streaming jobs over the feed and the catalogue."""
