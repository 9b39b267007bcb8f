"""Predefined queries over a directory of logs.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that run a job write
its output and checkpoint under ``work_dir``, by default a new directory under
``spark.checkpoint.dir``, and read the result back from there. On a rerun with the same
``work_dir``, a stream resumes, a table gets a new version, and a completed load is skipped.

The ``_sql`` modules express the same queries in DuckDB SQL, as an independent check.
"""
