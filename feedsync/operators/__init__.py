"""Skew-tolerant DataFrame operators with no procurement-specific logic."""
