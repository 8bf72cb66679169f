"""Structured Streaming jobs that consume streaming DataFrames and resume from their checkpoints."""
