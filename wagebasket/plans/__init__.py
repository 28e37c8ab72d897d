"""Runnable jobs, each a function that takes a Spark session and the path to the source tables.

Jobs that write tables also take a ``target`` folder. It defaults to a scratch folder that lasts
until the Spark application ends.

Each module has a companion ``_sql`` module with DuckDB reference queries for its exact results,
written independently of the Spark code. The tests compare the two.
"""
