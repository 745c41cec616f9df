"""Crash-safe, idempotent writers.

They only ever add files. Cleaning up superseded versions is left to the storage owner, and each
table supports a single writer at a time.
"""
