"""Structured Streaming jobs: continuous loading of roster exports and running movement counts."""
