"""Runs of consecutive calendar dates per key (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def date_runs(df: DataFrame, key: Sequence[str], date_col: str) -> DataFrame:
    """Maximal runs of consecutive dates: key, run_start, run_end, days.

    Dates are made distinct per key first, so the window below sorts at most
    one row per key and day. ``date - row_number`` is constant along a run.
    """
    key = list(key)
    days = df.select(*key, date_col).filter(F.col(date_col).isNotNull()).distinct()
    w = Window.partitionBy(*key).orderBy(date_col)
    tagged = days.withColumn("_grp", F.date_sub(F.col(date_col), F.row_number().over(w)))
    return (tagged.groupBy(*key, "_grp")
            .agg(F.min(date_col).alias("run_start"), F.max(date_col).alias("run_end"),
                 F.count(F.lit(1)).cast("int").alias("days"))
            .drop("_grp"))
