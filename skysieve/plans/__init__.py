"""Predefined queries that take a SparkSession and a directory of the standard input tables.

Each applies operators to those tables with the standard settings. Where SQL can express the result,
a constant next to the query holds a DuckDB reference implementation, and the tests compare the two.
"""
