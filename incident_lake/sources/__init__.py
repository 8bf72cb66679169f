"""Readers and writers for input tables, archives, delimited text, landing area objects and job outputs."""
