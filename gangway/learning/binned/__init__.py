"""Histogram-based random forests and boosted trees for large tables and long tuning runs.

MLlib keeps one object per row for every fit, and runs separate jobs for every level of every tree.
Here the rows are cached once, at one byte per value, and a single Spark job grows one level for
all fits that share them. Tasks build partial histograms, Spark aggregates them, and only the
totals are collected to the driver. Losses, gains and sampling rates match MLlib's; bin edges and
random samples do not, so the models are similar but not identical.
"""
