"""Predefined jobs that run on a directory of patient tables.

Every job is called as ``job(spark, data_dir)``, is configured through keyword arguments and returns
a DataFrame. Jobs that write output take an ``output_dir``, which defaults to a new directory in
shared scratch storage. The ``*_sql`` modules provide DuckDB SQL reference implementations of the
exact (non-approximate) jobs, which the tests compare results against.
"""
