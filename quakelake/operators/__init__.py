"""Reusable DataFrame steps: cleaning, aggregates, version selection, top-k, forest."""
