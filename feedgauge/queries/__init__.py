"""Predefined queries: each takes a session and a directory of tables, and returns a DataFrame.

They apply the operators and jobs to a snapshot, with the dates in ``snapshot``. Jobs that maintain
a table get a new one in the session's shared directory. Each topic has a matching ``_sql`` module
with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
