"""Structured Streaming jobs that incrementally update warehouse tables as rows arrive."""
