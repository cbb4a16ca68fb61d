"""Running totals over all rows in one order, without one task for all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import stored


def running_total(df: DataFrame, order: str, value: str, out: str, block: int) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to each one by the whole number ``order``.

    Rows are summed within blocks of ``block`` units of the order column. Only the
    totals of the blocks, of which a span of time has a fixed number, pass
    through one task. Each value of ``order`` must occur once.
    """
    rows = stored(df.withColumn("_block", F.floor(F.col(order) / block)), "running-total")
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_block").agg(F.sum(value).alias("_sum")).select(
        "_block", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_block").orderBy(order)
    return (rows.withColumn("_within", F.sum(value).over(within)).join(starts, "_block")
            .withColumn(out, F.col("_start") + F.col("_within")).drop("_block", "_within", "_start"))
