"""emporium: PySpark jobs for an online shop's raw feeds.

The package turns app behaviour logs, web server logs, login and ad-click logs,
order events, payment receipts and the user change feed into clean tables,
daily reports, user and goods profiles, streaming monitors and simple models.

Every job is a function from DataFrames (or a SparkSession and a folder of
tables) to a DataFrame, written with the DataFrame API so that Catalyst can
push filters into the Parquet scans, prune columns and plan the shuffles.
"""

__version__ = "0.1.0"
