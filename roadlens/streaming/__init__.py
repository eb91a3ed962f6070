"""Structured Streaming jobs: topic sources, exactly-once batch folders, the
speed and landing jobs, ordered per-trip state and sliding windows."""
