"""Daily summary tables per user and per goods item.

Each summary unions one narrow row per source event (behaviour, login,
order) into a common shape and aggregates once, instead of full-outer
joining per-source aggregates: one shuffle, and no side can fan out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.time import MICROS_PER_DAY, utc_date
from emporium.plans.behavior import clean_behavior
from emporium.plans.orders import distinct_order_events, line_amount, order_facts
from emporium.plans.tables import write_by_date
from emporium.session import new_run_dir
from emporium.sources.tables import read_table

USER_SUMMARY_COLUMNS = ("user_id", "summary_date", "pv", "fav", "cart", "buy", "goods", "logins", "failed_logins",
                        "orders", "paid_amount")
GOODS_SUMMARY_COLUMNS = ("goods_id", "summary_date", "pv", "visitors", "carts", "buys", "paid_qty", "paid_amount")


def _lit_null(t: str):
    return F.lit(None).cast(t)


def user_daily(clean: DataFrame, logins: DataFrame, events: DataFrame) -> DataFrame:
    b = clean.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.col("event_date").alias("summary_date"), "action", "goods_id",
        _lit_null("string").alias("result"), _lit_null("string").alias("event_type"),
        _lit_null("decimal(12,2)").alias("amount"))
    lg = logins.filter(F.col("user_id").isNotNull()).select(
        "user_id", utc_date("login_ts").alias("summary_date"), _lit_null("string").alias("action"),
        _lit_null("bigint").alias("goods_id"), "result", _lit_null("string").alias("event_type"),
        _lit_null("decimal(12,2)").alias("amount"))
    ev = events.select(
        "user_id", utc_date("event_ts").alias("summary_date"), _lit_null("string").alias("action"),
        _lit_null("bigint").alias("goods_id"), _lit_null("string").alias("result"), "event_type", "amount")
    rows = b.unionByName(lg).unionByName(ev)
    a = F.col("action")
    return (rows.groupBy("user_id", "summary_date")
            .agg(*[F.count(F.when(a == x, 1)).alias(x) for x in ("pv", "fav", "cart", "buy")],
                 F.count_distinct("goods_id").alias("goods"),
                 F.count(F.when(F.col("result") == "success", 1)).alias("logins"),
                 F.count(F.when(F.col("result") == "fail", 1)).alias("failed_logins"),
                 F.count(F.when(F.col("event_type") == "create", 1)).alias("orders"),
                 F.coalesce(F.sum(F.when(F.col("event_type") == "pay", F.col("amount"))), F.lit(0))
                 .cast("decimal(22,2)").alias("paid_amount"))
            .select(*USER_SUMMARY_COLUMNS))


def user_daily_inputs(spark: SparkSession, folder: str, date: dt.date | None = None):
    def rows(table: str, ts: str) -> DataFrame:
        df = read_table(spark, folder, table)
        if date is None:
            return df
        # A range over the stored timestamp, which the Parquet scan can use to skip row groups.
        start = int(dt.datetime(date.year, date.month, date.day, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
        first, end = (F.timestamp_micros(F.lit(us)) for us in (start, start + MICROS_PER_DAY))
        return df.filter((F.col(ts) >= first) & (F.col(ts) < end))

    return (clean_behavior(rows("behavior_log", "event_ts"), ("user_id", "event_date", "action", "goods_id")),
            rows("login_log", "login_ts"),
            distinct_order_events(rows("order_events", "event_ts"), ("user_id", "event_type", "amount", "event_ts")))


def write_user_daily(spark: SparkSession, folder: str, out: str, date: str | None = None) -> None:
    """Write the summary by summary_date; with ``date`` (yyyy-mm-dd) only that date is replaced.

    Only the date's rows are read, and only its folder is written. A date
    without source rows ends up empty, whatever it held before.
    """
    if date is None:
        write_by_date(user_daily(*user_daily_inputs(spark, folder)), out, "summary_date")
        return
    day = dt.date.fromisoformat(date)
    (user_daily(*user_daily_inputs(spark, folder, day)).drop("summary_date").coalesce(1)
     .write.mode("overwrite").parquet(f"{out}/summary_date={day.isoformat()}"))


def user_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and day: app actions, logins, orders and paid amount."""
    out = new_run_dir(spark, "user_daily_summary")
    write_user_daily(spark, folder, out)
    return spark.read.parquet(out).select(*USER_SUMMARY_COLUMNS)


def goods_daily(clean: DataFrame, details: DataFrame, events: DataFrame) -> DataFrame:
    pay_dates = (order_facts(events).filter(F.col("pay_ts").isNotNull())
                 .select("order_id", utc_date("pay_ts").alias("summary_date")))
    lines = details.join(pay_dates, "order_id").select(
        "goods_id", "summary_date", _lit_null("string").alias("action"), _lit_null("bigint").alias("user_id"),
        F.col("sku_num").cast("long").alias("qty"), line_amount().alias("amt"))
    b = clean.select("goods_id", F.col("event_date").alias("summary_date"), "action", "user_id",
                     _lit_null("bigint").alias("qty"), _lit_null("decimal(22,2)").alias("amt"))
    a = F.col("action")
    return (b.unionByName(lines).groupBy("goods_id", "summary_date")
            .agg(F.count(F.when(a == "pv", 1)).alias("pv"),
                 F.count_distinct(F.when(a == "pv", F.col("user_id"))).alias("visitors"),
                 F.count(F.when(a == "cart", 1)).alias("carts"), F.count(F.when(a == "buy", 1)).alias("buys"),
                 F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("paid_qty"),
                 F.coalesce(F.sum("amt"), F.lit(0)).cast("decimal(32,2)").alias("paid_amount"))
            .select(*GOODS_SUMMARY_COLUMNS))


def goods_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per goods item and day: views, visitors, carts, buys and paid sales, written by date."""
    out = new_run_dir(spark, "goods_daily_summary")
    df = goods_daily(clean_behavior(read_table(spark, folder, "behavior_log"),
                                    ("goods_id", "event_date", "action", "user_id")),
                     read_table(spark, folder, "order_details"),
                     distinct_order_events(read_table(spark, folder, "order_events")))
    write_by_date(df, out, "summary_date")
    return spark.read.parquet(out).select(*GOODS_SUMMARY_COLUMNS)
