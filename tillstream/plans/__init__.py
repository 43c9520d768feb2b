"""Predefined jobs that run on a directory of the shop's tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

If a job can be expressed in plain SQL, a ``<JOB>_SQL`` constant next to it defines the equivalent
DuckDB query, and the tests validate the job's output against it.
"""
