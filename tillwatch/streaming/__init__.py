"""Structured Streaming jobs that score and monitor transactions as they arrive."""
