"""Predefined queries with default settings.

Each takes a session and a folder containing the tables of :mod:`flowscope.schema`, and returns a
DataFrame. Jobs that write output run in a scratch directory and return the written data. Where a
result can be expressed in plain SQL, a reference query in DuckDB's dialect is defined next to the
function; the tests compare the two.
"""
