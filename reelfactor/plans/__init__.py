"""Batch jobs and reports.

Functions taking ``(spark, data_dir)`` read the service's tables from that directory. Jobs that
write also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Scoring jobs take a ``models_dir``, to use a model saved there instead of the stored one.

A *pair* is a user and a movie with at least one rating from 0.5 to 5. Unless a job says otherwise,
pairs are deduplicated by keeping the highest rating.

The ``*_sql`` modules contain the DuckDB reference queries that the tests compare results against.
"""
