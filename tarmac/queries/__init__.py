"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a directory of input tables, described in :mod:`tarmac.queries.inputs`. Queries that
write tables or models use a new directory under ``spark.checkpoint.dir``. To choose the output
location, call the jobs in :mod:`tarmac.plans` and :mod:`tarmac.streaming` directly.
"""
