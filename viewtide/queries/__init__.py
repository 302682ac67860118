"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write to a
new warehouse under the shared checkpoint directory and return the output read back from it.
The ``*_sql`` modules compute the same results in DuckDB SQL as an independent reference.
"""
