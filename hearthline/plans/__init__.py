"""Batch jobs that validate their inputs, chain operators and write the results."""
