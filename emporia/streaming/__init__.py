"""Structured Streaming jobs that keep results current as raw rows arrive."""
