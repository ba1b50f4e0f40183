"""Runnable jobs: each reads the tables of a data folder and returns its result.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
tables as ``<name>.parquet``; query parameters are keyword arguments.
"""
