"""Structured Streaming jobs.

Each ``start_`` function takes streaming DataFrames and returns the running query. A job stores its
checkpoint inside its output directory to keep the two in sync, and resumes from that checkpoint
when restarted with the same directory. Use ``runner.await_query`` to wait for termination.
"""
