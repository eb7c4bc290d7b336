"""Readers and writers for input tables, the CSV archive, job output and scratch space."""
