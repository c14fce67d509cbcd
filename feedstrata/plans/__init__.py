"""Batch jobs, grouped by subject.

Each module defines DataFrame transformations, followed by the jobs that apply them to the tables
in a data folder. Jobs take ``(spark, data_dir)``. Jobs that write tables also take ``folder``,
which defaults to a new folder under ``spark.checkpoint.dir``. Each companion ``*_sql`` module
defines the equivalent DuckDB SQL, which the tests use as a reference.
"""
