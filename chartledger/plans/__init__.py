"""Batch jobs that chain operators and write the results. Each job is safe to rerun."""
