"""Batch jobs: each takes input and output paths, runs one pipeline stage and returns a report."""
