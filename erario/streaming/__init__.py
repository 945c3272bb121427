"""Structured Streaming jobs that incrementally update warehouse tables as files and rows arrive."""
