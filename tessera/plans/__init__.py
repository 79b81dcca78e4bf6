"""Whole jobs over a folder of tables: each takes ``(spark, data_dir)`` and
returns the job's result as a DataFrame."""
