"""Structured Streaming jobs that keep the store current between nightly runs."""
