"""Batch jobs.

Each module exposes a job both as DataFrame transformations and as a ``(spark, data_dir)`` entry
point that reads the input tables from a directory and performs the writes. A ``.sql`` file named
after the job provides an independent reference implementation for the tests.
"""
