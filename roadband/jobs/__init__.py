"""Batch jobs that write output. Each takes its input and output locations as arguments."""
