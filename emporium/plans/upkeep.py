"""Jobs that keep stored data right: restated daily figures and the erasure of users who left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.time import utc_date
from emporium.plans.behavior import clean_rows
from emporium.plans.dims import latest_user_changes
from emporium.session import new_run_dir, stored, table_root
from emporium.sources.tables import read_table, table_path

# ------------------------------------------------------- restated figures


def load_received(clean: DataFrame, root: str) -> None:
    """Add the rows received on one or more dates to the daily figures.

    Each receive date has a folder of its own with what its rows add per event date and
    user. Loading a date again replaces its folder, so neither a repeated load nor one that was
    stopped half-way changes the result, and no load touches another one's figures.
    """
    per_user = (clean.groupBy(utc_date("recv_ts").alias("load_date"), "event_date", "user_id")
                .agg(F.count(F.lit(1)).alias("new_rows"), F.count_if(F.col("action") == "pv").alias("pv"),
                     F.count_if(F.col("action") == "buy").alias("buys")))
    (per_user.hint("rebalance", "load_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_date").parquet(f"{root}/loads"))


def restated_figures(spark: SparkSession, root: str) -> DataFrame:
    """Each event date's figures as they stood after every load that brought rows for it."""
    loads = spark.read.parquet(f"{root}/loads")
    sums = loads.groupBy("event_date", "load_date").agg(*[F.sum(c).alias(c) for c in ("new_rows", "pv", "buys")])
    # A user counts from the first load that knows them.
    first = loads.filter("user_id is not null").groupBy("event_date", "user_id").agg(F.min("load_date").alias("load_date"))
    new_users = first.groupBy("event_date", "load_date").agg(F.count(F.lit(1)).alias("users"))
    so_far = Window.partitionBy("event_date").orderBy("load_date")
    rows = sums.join(new_users, ["event_date", "load_date"], "left")
    return rows.select("event_date", "load_date", "new_rows", F.sum("pv").over(so_far).alias("pv"),
                       F.coalesce(F.sum("users").over(so_far), F.lit(0)).alias("users"), F.sum("buys").over(so_far).alias("buys"))


def daily_metrics_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Daily app figures after each day's newly received rows, late ones included."""
    root = table_root(spark, "daily_metrics_restatement")
    load_received(clean_rows(spark, folder, "event_date", "recv_ts", "user_id", "action"), root)
    return restated_figures(spark, root)


# ----------------------------------------------------------------- erasure

USER_TABLES = {"user_cdc": "change_rows", "behavior_log": "behavior_rows", "login_log": "login_rows", "ad_log": "ad_rows",
               "category_clicks": "category_rows"}


def erase_users(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the tables in ``folder`` that hold user ids to ``out``, without the users who deleted their account.

    A user is deleted if their last change is a deletion. Every other row is written as it
    stands. Returns a receipt per deleted user with the rows removed from each table.
    """
    latest = latest_user_changes(read_table(spark, folder, "user_cdc"))
    deleted = stored(latest.filter("op = 'd'").select("user_id"), "erased-users")
    removed = None
    for table, column in USER_TABLES.items():
        rows = read_table(spark, folder, table)
        rows.join(deleted, "user_id", "left_anti").select(*rows.columns).write.parquet(table_path(out, table))
        gone = rows.select("user_id").join(deleted, "user_id", "left_semi").groupBy("user_id").agg(
            F.count(F.lit(1)).alias("n")).select("user_id", F.lit(column).alias("of"), "n")
        removed = gone if removed is None else removed.unionByName(gone)
    per_user = removed.groupBy("user_id").agg(*[
        F.coalesce(F.sum(F.when(F.col("of") == c, F.col("n"))), F.lit(0)).alias(c) for c in USER_TABLES.values()])
    return stored(per_user, "erasure-receipts")


def erase_deleted_users(spark: SparkSession, folder: str) -> DataFrame:
    """Erase users who deleted their account from the logs and the change feed."""
    return erase_users(spark, folder, new_run_dir(spark, "erase_deleted_users"))
