"""Shared test utilities: source data builders, result comparison and naive reference implementations of the jobs."""
