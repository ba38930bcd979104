"""Batch jobs for the film tables.

Every job is a function of `(spark, data_dir)` that returns a DataFrame. Jobs that also write
tables, models or prediction files take `out`, the root directory of their `Workspace`.
"""
