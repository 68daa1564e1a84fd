"""Predefined queries. Each takes ``(spark, data_dir)`` and uses the default assumptions.

Queries that write tables use a new directory under ``spark.checkpoint.dir``; call the job directly
to set the output path. ``sql/<query>.sql`` defines each query's result in plain DuckDB SQL.
"""
