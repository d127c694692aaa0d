"""Batch jobs, grouped by purpose.

A ``.sql`` file next to a job is its DuckDB reference query; the tests compare their results.
"""
