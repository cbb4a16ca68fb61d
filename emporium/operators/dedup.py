"""Collapse redelivered copies and keep the latest version of a key.

Both are hash aggregations, so Spark combines map-side before the shuffle: a
key repeated many times costs one buffer per partition, not one task holding
every copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_copies(df: DataFrame) -> DataFrame:
    """One row per event, for at-least-once feeds whose redelivered copies repeat the whole row.

    Because copies are identical, this is a DISTINCT over the row, which
    Spark runs as a hash aggregate (no sort). Every column is a grouping
    key, so filters written after it on any column are pushed below the
    shuffle by Catalyst.
    """
    return df.distinct()


def latest_by(df: DataFrame, key: Sequence[str], order: Sequence[str],
              columns: Sequence[str] | None = None, earliest: bool = False) -> DataFrame:
    """The row with the greatest (or least) ``order`` tuple for each ``key``.

    Implemented as max/min over a struct whose leading fields are the order
    columns, which Spark aggregates partially per partition (skew-safe),
    instead of a window that would sort each key's rows in one task.
    """
    key = list(key)
    order = list(order)
    columns = [c for c in (columns or df.columns) if c not in key]
    payload = order + [c for c in columns if c not in order]
    agg = F.min if earliest else F.max
    packed = df.groupBy(*key).agg(agg(F.struct(*[F.col(c) for c in payload])).alias("_best"))
    return packed.select(*key, *[F.col(f"_best.{c}").alias(c) for c in columns])
