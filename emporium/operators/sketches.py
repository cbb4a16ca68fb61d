"""Bounded-memory summaries: heavy hitters and reproducible Bernoulli samples."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def _misra_gries_partition(key: str, k: int):
    """Per-partition Misra-Gries summary with at most ``k`` counters.

    Each Arrow batch is counted exactly (vectorised), merged into the running
    summary, and the summary is cut back to k counters by subtracting the
    (k+1)-th largest count: the mergeable form of the algorithm, so memory
    stays O(k + batch) whatever the partition size.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            counts = pdf[key].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({key: summary.index.astype("int64"), "_count": summary.values.astype("int64")})

    return run


def heavy_hitter_candidates(df: DataFrame, key: str, k: int) -> DataFrame:
    """Keys that may occur in more than 1/(k+1) of the rows; at most ``k`` of them.

    Every key with frequency above N/(k+1) is guaranteed to be returned.
    Partition summaries (k rows each) are merged by summing and keeping the k
    largest, which preserves that guarantee.
    """
    schema = StructType([StructField(key, LongType()), StructField("_count", LongType())])
    summaries = df.select(F.col(key).cast("long").alias(key)).filter(F.col(key).isNotNull()) \
        .mapInPandas(_misra_gries_partition(key, k), schema)
    merged = summaries.groupBy(key).agg(F.sum("_count").alias("_count"))
    return merged.orderBy(F.col("_count").desc(), F.col(key)).limit(k).select(key)


def hash_fraction(seed: int, *cols: str) -> Column:
    """A pseudo-random number in [0, 1) fixed by ``seed`` and the row's columns.

    Unlike ``rand``, it does not depend on partitioning or task order, so the
    same seed always selects the same rows.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, *id_cols: str) -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly."""
    return df.filter(hash_fraction(seed, *id_cols) < fraction)
