"""NumPy helpers that run inside tasks, each on one picture or one bounded block of rows."""
