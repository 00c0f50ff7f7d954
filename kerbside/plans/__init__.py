"""Batch jobs on taxi trips and road accidents.

Each job takes ``(spark, data_dir)``, where ``data_dir`` contains the tables in ``sources.tables``,
and returns a DataFrame. Jobs that write output also take an ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``. Each ``*_sql`` module provides brute-force DuckDB SQL
reference implementations of the corresponding jobs; the tests compare the two.
"""
