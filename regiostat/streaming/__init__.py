"""Structured Streaming jobs that keep the raw-row tables current as rows arrive."""
