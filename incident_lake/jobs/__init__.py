"""Batch jobs that take DataFrames and directories, write their results and are safe to rerun."""
