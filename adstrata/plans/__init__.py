"""Predefined runs of the jobs and reports over a directory of recorded tables.

A plan takes ``(spark, data_dir)`` and returns a DataFrame. It never modifies the recorded tables:
all writes go to its own scratch directory. The ``*_sql`` module next to a plan module computes
the same results in DuckDB SQL, and the tests compare the two.
"""
