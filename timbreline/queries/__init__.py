"""Predefined queries that expose each job and report as a function of a SparkSession and a snapshot folder.

These are thin wrappers around the library. Jobs that write use scratch copies of the stored tables
and read their results back, so the snapshot is never modified. The ``sql`` folder contains DuckDB
reference SQL for every exact query, which the tests use to verify the results.
"""
