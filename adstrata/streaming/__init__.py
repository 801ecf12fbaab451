"""Structured Streaming queries, with their sinks and checkpoints."""
