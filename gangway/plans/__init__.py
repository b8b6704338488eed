"""Batch jobs for passenger data.

Each job takes ``(spark, data_dir)``, reads the tables in that directory and returns a DataFrame.
Jobs that write output also take ``output_dir``, which defaults to a new directory under the shared
directory. The ``*_sql`` modules hold naive DuckDB SQL reference implementations for the tests.
"""
