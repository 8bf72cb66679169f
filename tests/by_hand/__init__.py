"""Unoptimised Python reference implementations used to verify the Spark jobs."""
