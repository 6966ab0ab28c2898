"""Structured Streaming jobs that keep state-day tables current as raw rows arrive."""
