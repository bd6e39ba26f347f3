"""Structured Streaming jobs that incrementally update stored tables.

Each ``start_*`` function takes streams and an output directory and returns the running query; the
matching ``read_*`` function returns the stored table. The checkpoint is kept in the output
directory, so restarting a job with the same directory resumes it. Late data is never dropped.
``jobs`` provides path-based entry points.
"""
