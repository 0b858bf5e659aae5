"""Whole jobs.  Each public job is a function of ``(spark, data_dir)``.

``data_dir`` is the folder holding the input tables as ``<name>.parquet``.
"""
