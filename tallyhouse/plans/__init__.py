"""Predefined jobs and reports over a data directory, each a function of ``(spark, data_dir)``.

A plan only wires the directory's datasets to the operators, models and jobs that implement the logic.
Output tables are written to a new directory under ``spark.checkpoint.dir``. Each module has a companion
``_sql`` module with equivalent DuckDB queries, which the tests use as a reference.
"""
