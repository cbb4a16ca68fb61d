"""Gap-based sessionisation that does not funnel a busy key into one task.

A session of a key is a maximal run of its events, in time order, where each
gap to the previous event is at most ``gap_seconds``.

A plain window partitioned by key would sort all events of a key in a single
task; an account or address sending a third of all rows would then hold one
task for most of the job. Instead the work runs in two levels:

1. Events are split by key and a time bucket (an hour by default). Within a
   bucket a window finds local sessions. The hottest key is now spread over
   as many tasks as it has active buckets.
2. Local sessions (a handful per key and bucket) are chained across bucket
   boundaries with a second, tiny window per key: a local session continues
   the previous one when the gap between them is within the limit.

``assign_sessions`` gives each event the start time of its global session, so
callers can aggregate sessions however they need; it stores the events of step
1, since both steps read them. ``summarise_sessions`` returns sessions only: it
reduces each local session to one row and never goes back to the events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from emporium.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND
from emporium.session import stored


def _local_sessions(df: DataFrame, key: Sequence[str], ts: str, tiebreak: str, gap: int,
                    bucket_micros: int) -> tuple[DataFrame, WindowSpec]:
    """Events with their time ``_us``, bucket ``_b`` and session number ``_lid`` in it, and the window used."""
    ev = (df.filter(F.col(ts).isNotNull())
          .withColumn("_us", F.unix_micros(F.col(ts)))
          .withColumn("_b", F.floor(F.col("_us") / bucket_micros)))
    w_local = Window.partitionBy(*key, "_b").orderBy("_us", tiebreak)
    prev = F.lag("_us").over(w_local)
    ev = ev.withColumn("_new", F.when(prev.isNull() | (F.col("_us") - prev > gap), 1).otherwise(0))
    return ev.withColumn("_lid", F.sum("_new").over(w_local.rowsBetween(Window.unboundedPreceding, 0))), w_local


def _chain(local: DataFrame, key: Sequence[str], gap: int) -> tuple[DataFrame, WindowSpec]:
    """Local sessions (_ls to _le) with the start ``_gs`` of their global session, and the window used."""
    w_chain = Window.partitionBy(*key).orderBy("_ls")
    prev_end = F.lag("_le").over(w_chain)
    local = local.withColumn("_gnew", prev_end.isNull() | (F.col("_ls") - prev_end > gap))
    start = F.last(F.when(F.col("_gnew"), F.col("_ls")), ignorenulls=True)
    return local.withColumn("_gs", start.over(w_chain.rowsBetween(Window.unboundedPreceding, 0))), w_chain


def summarise_sessions(df: DataFrame, key: Sequence[str], ts: str, tiebreak: str, column: str,
                       gap_seconds: float = 1800, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """One row per session: key, session_start, session_end, events, and ``column`` of its first and last event.

    The latter two are ``first_<column>`` and ``last_<column>``. Null keys
    and times are treated as in :func:`assign_sessions`.
    """
    gap = int(gap_seconds * MICROS_PER_SECOND)
    ev, _ = _local_sessions(df, key, ts, tiebreak, gap, bucket_micros)
    place = F.struct("_us", tiebreak, column)
    local = ev.groupBy(*key, "_b", "_lid").agg(
        F.min("_us").alias("_ls"), F.max("_us").alias("_le"), F.count(F.lit(1)).alias("_n"),
        F.min(place).alias("_first"), F.max(place).alias("_last"))
    chained, _ = _chain(local, key, gap)
    return (chained.groupBy(*key, "_gs")
            .agg(F.max("_le").alias("_le"), F.sum("_n").alias("events"), F.min("_first").alias("_first"),
                 F.max("_last").alias("_last"))
            .select(*key, F.timestamp_micros("_gs").alias("session_start"),
                    F.timestamp_micros("_le").alias("session_end"), "events",
                    F.col("_first")[column].alias(f"first_{column}"), F.col("_last")[column].alias(f"last_{column}")))


def assign_sessions(df: DataFrame, key: Sequence[str], ts: str, tiebreak: str,
                    gap_seconds: float = 1800, bucket_micros: int = MICROS_PER_HOUR,
                    start_col: str = "session_start", prev_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``start_col``: the first timestamp of the event's session.

    For each column in ``prev_cols`` a ``prev_<column>`` holds that column of
    the previous event in the same session (null for a session's first
    event), so consecutive pairs never need a window over a whole session.
    Rows with a null key form their own key value (null is grouped like any
    other value), rows with a null timestamp are dropped.
    """
    key = list(key)
    prev_cols = list(prev_cols)
    gap = int(gap_seconds * MICROS_PER_SECOND)
    ev, w_local = _local_sessions(df, key, ts, tiebreak, gap, bucket_micros)
    for c in prev_cols:
        ev = ev.withColumn(f"_lag_{c}", F.lag(c).over(w_local))

    ev = stored(ev, "sessions")

    last = F.max(F.struct("_us", tiebreak, *prev_cols)).alias("_last")
    local = ev.groupBy(*key, "_b", "_lid").agg(F.min("_us").alias("_ls"), F.max("_us").alias("_le"), last)
    local, w_chain = _chain(local, key, gap)
    local = local.withColumn("_pl", F.when(~F.col("_gnew"), F.lag("_last").over(w_chain)))
    renamed = [F.col(k).alias(f"_k{i}") for i, k in enumerate(key)]
    starts = (local.groupBy(*key, "_b")
              .agg(F.sort_array(F.collect_list(F.struct("_lid", "_gs", "_pl"))).alias("_starts"))
              .select(*renamed, F.col("_b").alias("_sb"), "_starts"))
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(key)] + [F.col("_b") == F.col("_sb")]
    joined = ev.join(starts, on=cond, how="inner")
    entry = F.element_at(F.col("_starts"), F.col("_lid").cast("int"))
    prevs = [F.when(F.col("_new") == 0, F.col(f"_lag_{c}")).otherwise(entry["_pl"][c]).alias(f"prev_{c}")
             for c in prev_cols]
    return joined.select(*df.columns, F.timestamp_micros(entry["_gs"]).alias(start_col), *prevs)
