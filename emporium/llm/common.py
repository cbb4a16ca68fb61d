"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import new_run_dir

# The white space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
WORD_BREAKS = " \t\n\x0b\f\r"
WORD_BREAK_RUN = r"[\x20\x09-\x0D]+"
BROADCAST_ROWS = 50_000


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` stored as Parquet below ``spark.checkpoint.dir`` and read back.

    Cuts the lineage on storage that outlives executors. The files also tell
    Spark the real size of the table, so a later join broadcasts it only
    where it is small.
    """
    path = new_run_dir(df.sparkSession, f"llm/{job}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(table: DataFrame) -> DataFrame:
    """``table``, marked for a broadcast join if it has at most ``BROADCAST_ROWS`` rows.

    For stored tables with a few numbers a row. Written by many tasks, they lie in many
    small files and look larger to Spark than they are; it would then deal the other
    side of the join by key.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def sampled(rows: DataFrame, key: str, size: int, group: str | None = None) -> DataFrame:
    """At most ``size`` of the rows (of each ``group``, if given): those whose ``key`` has the smallest hashes.

    Rows are counted first. Hashes beyond a limit that leaves about twice the sample
    are dropped where they are read, so little is moved however large the table is.
    The group must not be null.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(key))

    def low(count: Column) -> Column:  # hashes are spread evenly over all 64-bit numbers
        return F.col("_hash") <= F.least(F.lit(1.0), 2.0 * size / count) * 2.0 ** 64 - 2.0 ** 63

    if group is None:
        return hashed.filter(low(F.lit(max(1, rows.count())))).orderBy("_hash", key).limit(size).drop("_hash")
    counts = written(rows.groupBy(group).agg(F.count("*").alias("_count")), "sample-counts")
    turn = F.row_number().over(Window.partitionBy(group).orderBy("_hash", key))
    return (hashed.join(sent_if_small(counts), group).filter(low(F.col("_count"))).withColumn("_turn", turn)
            .filter(F.col("_turn") <= size).drop("_hash", "_count", "_turn"))


def words_of(text: Column) -> Column:
    """The words of ``text`` as an array; null or blank text has none."""
    trimmed = F.btrim(text, F.lit(WORD_BREAKS))
    return (F.when(F.coalesce(F.length(trimmed), F.lit(0)) == 0, F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, WORD_BREAK_RUN)))


def key_of(name: str) -> Column:
    """Column ``name`` as a text that is never null, so that null is a join key like any other value."""
    return F.to_json(F.struct(F.col(f"`{name}`").alias("v")))


def with_places(df: DataFrame, group: str, order: Sequence[str], job: str) -> DataFrame:
    """Add ``place``, a row's number from 0 within its ``group`` in ``order``, and ``rows``, the group's size.

    ``group`` must not be null. Rows are sorted over many tasks by range, so a
    group with a third of all rows is spread out too. Each task numbers its
    own rows, and a count per group and task gives it its first number.
    """
    if df.isEmpty():
        return df.withColumns({"place": F.lit(0).cast("long"), "rows": F.lit(0).cast("long")})
    placed = written(df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                     .withColumns({"_task": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}), job)
    every = Window.partitionBy(group)
    before = every.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(group, "_task").agg(F.count("*").alias("n"), F.min("_at").alias("first"))
              .select(group, "_task", F.sum("n").over(every).alias("rows"),
                      (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return (placed.join(starts, [group, "_task"]).withColumn("place", F.col("_at") + F.col("shift"))
            .drop("_task", "_at", "shift"))


def whole_numbers(vector: Column, scale: int, limit: int) -> Column:
    """A vector's components as floor(scale * x), within ``limit`` both ways.

    Null for a vector that is null or holds null or non-finite components.
    """
    wide = vector.cast("array<double>")
    finite = F.forall(wide, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(wide, lambda c: F.floor(
        F.greatest(F.lit(-float(limit)), F.least(F.lit(float(limit)), c * scale))).cast("int")))


def of_one_length(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose ``vector`` has the most common length, the smaller of equally common ones; empty ones never."""
    size = F.size(vector)
    sizes = rows.filter(size > 0).groupBy(size.alias("n")).count()
    most = sizes.agg(F.max(F.struct("count", -F.col("n"))).alias("m")).first().m
    return rows.filter(size == (most[1] * -1 if most else -1))
