"""Readers and writers for stage tables, landed files, incremental tables and scratch space."""
