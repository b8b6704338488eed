"""Prediction pipelines for raw, incomplete passenger lists, built on Spark SQL and MLlib.

``functions``, ``operators`` and ``learning`` are schema-agnostic and take column names as
arguments. ``sources`` reads and writes tables. ``plans`` and ``streaming`` compose them
into the passenger jobs.
"""

__version__ = "0.2.0"
