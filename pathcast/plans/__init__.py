"""Batch jobs that read a warehouse, apply operators and write results. All are safe to rerun."""
