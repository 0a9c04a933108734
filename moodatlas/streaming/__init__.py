"""Structured Streaming jobs that update a result as files arrive in a ``source`` directory.

Each job checkpoints under ``output`` and resumes from there without losing or duplicating rows.
By default a job processes the available files and returns the result; with ``follow`` it
keeps running. ``files_per_batch`` limits the micro-batch size, and ``partitions`` sets the
number of state store partitions.
"""
