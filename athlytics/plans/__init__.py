"""Batch jobs and reports, grouped by layer and domain.

Each subpackage's modules operate on DataFrames and paths. Its `queries` module runs them against a directory of
tables, and each query has a `.sql` file of the same name with the equivalent plain SQL.
"""
