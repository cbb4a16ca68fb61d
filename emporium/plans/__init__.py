"""Batch jobs, one module per subject area.

Each public job has two layers: a function over DataFrames that holds the
logic, and a function ``(spark, folder)`` that reads the tables it needs from
a folder of Parquet files and calls it.
"""
