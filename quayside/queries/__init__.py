"""Preconfigured entry points that run each job on a folder of raw source tables.

Each function takes ``(spark, data_dir)``, writes its job's output to a new folder under
``spark.checkpoint.dir``, and returns the result read back from there. Recurring jobs are replayed
month by month, each run seeing the source as of its run date.

The ``*_sql`` modules define equivalent DuckDB queries; the tests compare the two results.
"""
