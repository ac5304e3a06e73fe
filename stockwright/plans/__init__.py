"""Jobs and reports: each takes a SparkSession and an input directory, and returns a DataFrame.

Each ``*_sql`` module holds the DuckDB reference queries used to test the corresponding module.
"""
