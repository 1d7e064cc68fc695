"""Batch jobs that validate input, run operators and write the results to storage."""
