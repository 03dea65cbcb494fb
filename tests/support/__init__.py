"""Shared test helpers: row builders, comparisons and naive reference implementations of the jobs."""
