"""Batch jobs that read inputs, apply operators and write results. Every job is safe to rerun."""
