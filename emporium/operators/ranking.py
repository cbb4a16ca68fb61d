"""Top-n reports, overall and per group, with explicit tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import ensure_checkpoint_dir


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` numbered 1..n.

    ``orderBy(...).limit(n)`` plans as TakeOrderedAndProject: each partition
    keeps its own n best rows and only those reach the final merge.
    """
    best = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group (row_number: no gaps, no ties).

    Call it on aggregated rows (one per group and item), so that a window
    partition holds items, not raw events.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def global_row_number(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1..N in ``order`` without funnelling rows into one task.

    A window with no partition key sorts and numbers all rows in a single
    task. Here a range-partitioned sort spreads the rows over many tasks in
    order, and each row records its task and its position inside the task.
    The placed rows are checkpointed to ``spark.checkpoint.dir`` so the
    positions stay fixed if a task is re-run. One count per task (a table
    with as many rows as tasks, whatever the data size) then gives every
    task its starting number. ``order`` must be total: end it with a
    unique column.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = (df.orderBy(*order)
              .withColumn("_task", F.spark_partition_id())
              .withColumn("_at", F.monotonically_increasing_id())
              .checkpoint())
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
              .select("_task", "_first", "_start"))
    number = F.col("_start") + F.col("_at") - F.col("_first") + 1
    return (placed.join(F.broadcast(starts), "_task")
            .withColumn(rank_col, number).drop("_task", "_at", "_first", "_start"))
