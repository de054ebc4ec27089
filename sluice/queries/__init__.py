"""Predefined queries that run the jobs and reports over one folder of logs.

Each query takes a SparkSession and a folder path and returns a DataFrame. Jobs write to a scratch
folder and return their stored output. Where a query can be expressed in SQL, the adjacent
``<NAME>_SQL`` constant holds the DuckDB reference query, over views named after the logs.
"""
