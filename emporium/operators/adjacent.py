"""The neighbouring row of each row within its key, without one task per key.

``lag``/``lead`` over a window partitioned by key sort all rows of a key in
a single task, so a key holding a third of the rows would hold one task for
most of the job. Here the key is split by buckets of a numeric order column:

1. Within a (key, bucket) a window gives every row its neighbour, except
   the bucket's first row.
2. Each (key, bucket) contributes one summary row (its last row); a window
   per key over these summaries, one row per bucket the key touches, hands
   each bucket the last row of the key's previous bucket.

The hottest key is spread over as many tasks as it has buckets, and the
summaries are what stays per key. The rows of step 1 are stored, since both
steps read them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import stored


def neighbour_in_order(df: DataFrame, key: Sequence[str], order: Column, tiebreak: str, cols: Sequence[str],
                       bucket_width: int, prefix: str = "prev_", following: bool = False) -> DataFrame:
    """Add ``<prefix><col>`` for each of ``cols``: that column of the adjacent row in its key.

    Rows of a key are ordered by ``order`` (a whole-number expression, for
    example a sequence id or epoch microseconds), ties by the numeric
    column ``tiebreak``. The adjacent row is the one before, or with
    ``following`` the one after; it is null at the key's edge. Rows with a
    null order are dropped; null keys form their own key value.
    ``bucket_width`` is the order span handled per task and key.
    """
    key = list(key)
    cols = list(cols)
    sign = -1 if following else 1
    ev = (df.withColumn("_o", order.cast("long") * sign).filter(F.col("_o").isNotNull())
          .withColumn("_t", F.col(tiebreak).cast("long") * sign)
          .withColumn("_b", F.floor(F.col("_o") / bucket_width)))
    w_local = Window.partitionBy(*key, "_b").orderBy("_o", "_t")
    ev = ev.withColumn("_first", F.row_number().over(w_local) == 1)
    for c in cols:
        ev = ev.withColumn(f"_lag_{c}", F.lag(c).over(w_local))

    ev = stored(ev, "neighbours")
    last = F.max(F.struct("_o", "_t", *cols)).alias("_last")
    summary = ev.groupBy(*key, "_b").agg(last)
    w_chain = Window.partitionBy(*key).orderBy("_b")
    renamed = [F.col(k).alias(f"_k{i}") for i, k in enumerate(key)]
    carry = summary.select(*renamed, F.col("_b").alias("_cb"), F.lag("_last").over(w_chain).alias("_carry"))
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(key)] + [F.col("_b") == F.col("_cb")]
    joined = ev.join(carry, on=cond, how="inner")
    picked = [F.when(F.col("_first"), F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"{prefix}{c}")
              for c in cols]
    return joined.select(*df.columns, *picked)


def last_value_before(df: DataFrame, key: Sequence[str], order: Column, tiebreak: str, value: str,
                      bucket_width: int, out_col: str) -> DataFrame:
    """Add ``out_col``: the last non-null ``value`` among the rows before each row in its key.

    An as-of lookup: rows that carry a value (for example views with their
    traffic source) and rows that look one up (for example purchases) are
    one frame ordered by ``order``, ties by the numeric ``tiebreak``;
    strictly earlier rows count. Null when no earlier row has a value. The
    same two levels as :func:`neighbour_in_order`: the value carried into a
    bucket is the last one of the key's earlier buckets.
    """
    key = list(key)
    ev = (df.withColumn("_o", order.cast("long")).filter(F.col("_o").isNotNull())
          .withColumn("_t", F.col(tiebreak).cast("long"))
          .withColumn("_b", F.floor(F.col("_o") / bucket_width)))
    w_local = Window.partitionBy(*key, "_b").orderBy("_o", "_t")
    ev = ev.withColumn("_in", F.last(value, ignorenulls=True).over(
        w_local.rowsBetween(Window.unboundedPreceding, -1)))
    ev = stored(ev, "neighbours")
    summary = ev.groupBy(*key, "_b").agg(
        F.max(F.when(F.col(value).isNotNull(), F.struct("_o", "_t", F.col(value).alias("_v")))).alias("_last"))
    w_chain = Window.partitionBy(*key).orderBy("_b")
    renamed = [F.col(k).alias(f"_k{i}") for i, k in enumerate(key)]
    carried = F.last(F.col("_last._v"), ignorenulls=True).over(w_chain.rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(*renamed, F.col("_b").alias("_cb"), carried.alias("_carry"))
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(key)] + [F.col("_b") == F.col("_cb")]
    joined = ev.join(carry, on=cond, how="inner")
    return joined.select(*df.columns, F.coalesce(F.col("_in"), F.col("_carry")).alias(out_col))
