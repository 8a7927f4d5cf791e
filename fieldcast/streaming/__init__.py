"""Structured Streaming versions of the batch jobs.

Weather services revise historical data, so these jobs accept arbitrarily late rows and use no
watermarks. Each job stores its tables and checkpoint in one folder, and resumes when restarted
with the same folder.
"""
