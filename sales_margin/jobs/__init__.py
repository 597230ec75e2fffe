"""Batch jobs that write files and tables.

Each module defines a job that takes its paths as arguments, and a ``(spark, data_dir)`` named query
that runs the job on a data directory and writes to a new path in shared scratch storage.
"""
