"""Tables for jobs that merge new input into earlier results.

A merge writes only the keys that its input touches, to a folder of its own,
and then adds that folder to the table's list of commits. Readers combine the
listed folders. Every ``FULL_EVERY``-th merge writes the whole table, so a
reader never combines more folders than that. A run stopped half-way has
added nothing to the list: rerunning it neither loses nor doubles rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# The errors that mean a table has no files yet; any other read error must not pass for an empty table.
NOT_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
COMMIT_SCHEMA = "version int, folder string"
FULL_EVERY = 30


def write_by_date(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` in folders by ``column``, each date in as few files as its size asks for.

    Without the rebalancing every task of the stage before would write a
    file of its own into every date. Spark splits dates that are too large
    for one task.
    """
    df.hint("rebalance", column).write.mode("overwrite").partitionBy(column).parquet(path)


def stored_rows(spark: SparkSession, root: str) -> tuple[int, DataFrame | None]:
    """(number of merges so far, rows to combine), or (0, None) for a table not yet written.

    The rows are those of the last full merge and of the merges since; column
    ``version`` tells which merge wrote a row.
    """
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/commits")
    except AnalysisException as error:
        if error.getCondition() not in NOT_WRITTEN:
            raise
        return 0, None
    recent = commits.orderBy(F.col("version").desc()).limit(FULL_EVERY).collect()
    if not recent:
        return 0, None
    top = recent[0].version
    live = [c.folder for c in recent if c.version >= top - top % FULL_EVERY]
    return top, spark.read.parquet(*[f"{root}/rows/{folder}" for folder in live])


def merge_rows(spark: SparkSession, root: str, batch: DataFrame,
               combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``batch`` to the table at ``root``; returns the whole table, combined.

    ``combine`` turns rows of several merges into one state per key. It must
    give the same result when it is applied to its own output together with
    newer rows. A table has one writer at a time.
    """
    top, stored = stored_rows(spark, root)
    version = top + 1
    rows = batch.withColumn("version", F.lit(version))
    full = version % FULL_EVERY == 0
    if full and stored is not None:
        rows = combine(stored.unionByName(rows)).withColumn("version", F.lit(version))
    folder = uuid.uuid4().hex
    rows.write.parquet(f"{root}/rows/{folder}")
    commit = spark.range(0, 1, 1, 1).select(F.lit(version).alias("version"), F.lit(folder).alias("folder"))
    commit.write.mode("append").parquet(f"{root}/commits")
    return combine(stored_rows(spark, root)[1])
