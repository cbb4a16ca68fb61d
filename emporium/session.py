"""Session construction and shared scratch locations."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package expects. Time zone matters only for how
# timestamps are displayed: all date and hour logic is computed from epoch
# microseconds and is therefore UTC whatever the session zone is.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Spark deletes the checkpoint files it wrote once their data is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_conf(input_tb: float) -> dict[str, str]:
    """Settings for a cluster job reading about ``input_tb`` terabytes.

    Shuffle partitions: one per GB of input (shuffles move a fraction of
    the input after projection and filtering), capped at 100,000 to keep
    map-status and scheduling overhead bounded; AQE merges small ones and
    splits skewed ones. Scans split files at 256 MB; skewed join partitions above
    1 GB are split; streaming state lives in RocksDB so that dedup and
    session state can exceed executor memory; broadcast stays capped at a
    size any executor can hold.
    """
    partitions = min(100_000, max(200, int(input_tb * 1000)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(app_name: str = "emporium", master: str | None = None,
                  conf: dict[str, str] | None = None, input_tb: float | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the package defaults applied.

    ``input_tb`` adds :func:`cluster_conf` for a job of that input size;
    explicit ``conf`` entries win over both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = cluster_conf(input_tb) if input_tb else {}
    for key, value in {**DEFAULT_CONF, **sized, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming state or write intermediate tables
    put them here, because on a cluster it is the one location every executor
    and a restarted driver can reach. Raises when the setting is absent.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext's RDD checkpoint folder at ``spark.checkpoint.dir``."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


# Folders named inside the innermost ``passing_tables`` block; None outside of any.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    path = f"{checkpoint_root(spark)}/emporium/{job}/{uuid.uuid4().hex}"
    if (passing := _passing.get()) is not None:
        passing.append(path)
    return path


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the folders that jobs take from :func:`new_run_dir` inside the block when it ends.

    A job's intermediate tables must outlive its result's evaluation. So store the
    result inside the block, in a folder named before it.
    """
    before = _passing.set([])
    try:
        yield
    finally:
        made = _passing.get()
        _passing.reset(before)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written below the checkpoint root and read back.

    For a frame that a job uses twice: its input is then read and prepared
    once, and lost executors don't lose it.
    """
    return stored_at(df, new_run_dir(df.sparkSession, job))


def stored_at(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the new folder ``path`` and read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_root(spark: SparkSession, job: str) -> str:
    """Where ``job`` keeps tables and checkpoints that its next run continues.

    That is a folder below the setting ``spark.emporium.tables``. Where it is
    unset, each run starts anew in a folder of its own.
    """
    tables = spark.conf.get("spark.emporium.tables", None)
    return f"{tables.rstrip('/')}/{job}" if tables else new_run_dir(spark, job)
