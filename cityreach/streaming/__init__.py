"""Structured Streaming jobs that incrementally update stored tables.

Each job processes all available input and returns its table. When rerun with the same ``output_dir``, it resumes
from the checkpoint there, whether the previous run completed or crashed. Late data is never dropped.
"""
