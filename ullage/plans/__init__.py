"""Predefined queries over a data directory. Every public function takes ``(spark, data_dir)``.

Where a query can be expressed in SQL, a constant next to the function holds the equivalent DuckDB
query, and the tests compare the two results.
"""
