"""Predefined queries over a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write to a
scratch directory; call the job directly to keep its output. The ``*_sql`` modules define the
equivalent queries in DuckDB SQL, and the tests compare the results.
"""
