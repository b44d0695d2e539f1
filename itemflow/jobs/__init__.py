"""Batch jobs that take paths, update tables or files atomically and return a report."""
