"""Structured Streaming jobs that incrementally update tables as flights and updates arrive."""
