"""Structured Streaming jobs.

Every ``start_*`` function takes streaming DataFrames as input, along with output paths and a checkpoint
directory. When restarted from the same checkpoint, a job resumes without losing or duplicating rows. By default a
job processes all available data and stops; with ``every="30 seconds"`` it keeps running at that trigger interval.
"""
