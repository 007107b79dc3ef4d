"""Batch jobs that maintain tables. All jobs are safe to rerun after a failure."""
