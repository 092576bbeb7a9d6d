"""Structured Streaming services. Each ``start_*`` function returns the running query."""
