"""Reusable DataFrame operators for jobs, streams and analyses."""
