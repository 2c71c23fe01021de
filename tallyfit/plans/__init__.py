"""End-to-end jobs over the census tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the Parquet tables defined in
``census``, and returns a DataFrame. Each ``<module>_sql`` module provides independent DuckDB
reference queries that the tests use to verify the results of ``<module>``.
"""
