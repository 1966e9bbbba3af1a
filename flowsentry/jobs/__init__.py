"""Batch jobs that read from input paths, chain operators and write the results."""
