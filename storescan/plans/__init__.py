"""Batch jobs that chain operators, write to a warehouse and report their results."""
