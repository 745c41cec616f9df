"""Structured Streaming jobs that accept arbitrarily late data and resume from a checkpoint."""
