"""Predefined queries. Each takes ``(spark, data_dir)``, reads its tables and returns a DataFrame.

Queries that write also take an ``output`` directory, by default a new one in the shared directory.
"""
