"""Predefined queries over a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write use a new warehouse in
the cluster's shared directory, so the inputs are never modified.
"""
