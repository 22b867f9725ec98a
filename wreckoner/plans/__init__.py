"""Batch jobs over the collision records.

Transformations take tables and return a DataFrame. Each job also has an entry point of the form
``job(spark, data_dir)``, which runs it on a directory of Parquet tables. The ``*_sql`` modules
provide reference implementations in plain DuckDB SQL, and the tests compare the two.
"""
