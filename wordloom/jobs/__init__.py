"""Job entry points that read from a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``sql``
directory has DuckDB reference queries for most jobs, and the tests compare results against them.
"""
