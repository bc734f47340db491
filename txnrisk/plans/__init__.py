"""Batch jobs that run on a data directory.

Each job is a function ``job(spark, data_dir, ...)`` that returns a DataFrame. Jobs that write results take an
``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``. Each module has a companion
``MODULE_sql`` that computes the same results in DuckDB SQL where possible, as an independent check.
"""
