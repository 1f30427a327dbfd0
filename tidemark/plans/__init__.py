"""Data transformations and jobs, organised by domain.

Each package contains DataFrame transformations and a ``jobs`` module that binds them to the tables
in a directory: every job is called as ``job(spark, data_dir)``. Jobs that write take an optional
``out_dir``, which defaults to a new scratch directory. They modify ``data_dir`` only if ``out_dir``
points to that same directory.

The ``sql`` directories contain equivalent DuckDB queries, used as reference implementations in the
tests.
"""
