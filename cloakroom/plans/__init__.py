"""Predefined queries over the standard tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries never modify ``data_dir``: all output goes to a new directory under ``spark.checkpoint.dir``.
Each module has a matching ``*_sql`` module with an independent reference implementation in DuckDB SQL.
"""
