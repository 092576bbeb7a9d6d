"""Predefined jobs that run on a data directory, each a function of ``(spark, data_dir)``.

Jobs that write data accept an optional ``output`` directory, defaulting to a new one under
``spark.checkpoint.dir``. Each ``x_sql`` module holds DuckDB reference queries for the jobs in
``x``; the tests compare their results with the Spark output.
"""
