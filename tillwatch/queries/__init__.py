"""Predefined queries over a directory of the standard tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. A query that runs a
whole job writes that job's tables to a new directory under ``spark.checkpoint.dir``. The ``*_sql``
modules contain equivalent DuckDB SQL, and the tests compare the results of the two.
"""
