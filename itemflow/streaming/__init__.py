"""Structured Streaming jobs that read from file sources and resume from checkpoints."""
