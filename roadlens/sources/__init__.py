"""Readers: stored history tables and raw topic records."""
