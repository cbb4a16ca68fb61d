"""Load the shop's tables from a folder of Parquet files.

Each table lives at ``<folder>/<name>.parquet``. Reads are lazy, so filters and
column selections written later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table in ``folder``, stored as files or as folders of files.

    New files are picked up as they land, oldest first: those whose name
    starts with ``name`` and ends in ``.parquet``, and those in a folder of such
    a name, as Spark's own writer leaves them. The schema comes from the files
    already present, so a stream never has to infer it from partial input.
    """
    paths = f"{folder.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(paths).schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(paths)


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin a scan that arrives as fewer splits than the cluster has task slots.

    Costly per-row work (regular expressions over raw lines or long texts)
    otherwise runs in as many tasks as the input has splits; a single large
    row group would keep one core busy while the rest wait. Inputs that
    already have enough splits, as any large table does, are left alone, so
    no large shuffle is ever added.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df
