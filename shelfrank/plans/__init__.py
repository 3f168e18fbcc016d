"""Predefined queries over a shop's data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory is never modified. Queries that write output use a new directory under
``spark.checkpoint.dir``; use the entry points in ``shelfrank.jobs`` to choose the output path.
"""
