"""Batch jobs that orchestrate the operators and persist intermediate results."""
