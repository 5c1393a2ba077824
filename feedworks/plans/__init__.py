"""Built-in queries. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Queries select the input tables and parameters, and delegate the transformations to the operators. Each ``*_sql`` module
holds the DuckDB reference SQL that the tests compare the corresponding query module against.
"""
