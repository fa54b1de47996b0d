"""Batch jobs that maintain tables in an output folder. All are safe to interrupt and rerun."""
