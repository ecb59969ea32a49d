"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and a folder, and returns the running query.
The folder holds both the job's checkpoint and its tables, so starting a job on the same folder
resumes it. ``interval_seconds=None`` processes all available data and stops; a number keeps the job
running with that trigger interval.
"""
