"""Sinks for human-readable output, not intended for downstream jobs."""
