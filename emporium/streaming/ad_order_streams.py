"""Ad clicks joined to the orders that follow, as two live streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE
from emporium.operators.adjacent import last_value_before
from emporium.session import table_root
from emporium.sources.tables import read_table_stream
from emporium.streaming.sinks import read_optional, run_available, write_batch

FOLLOWS_WITHIN = 30 * MICROS_PER_MINUTE
CLICKS = "click_id bigint, user_id bigint, ad_id bigint, click_ts timestamp, batch int"
ORDERS = ("order_id bigint, placed struct<event_ts: timestamp, event_id: bigint, user_id: bigint, "
          "amount: decimal(12,2)>, batch int")


def following_orders(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Each click with the first order its user placed within 30 minutes, nulls where there is none.

    Clicks and orders form one timeline per user, read backwards: the order last seen
    before a click is the next one in time. No click meets more than one order, so a
    user with a third of all clicks costs no more than others. At equal times the order
    counts as later.
    """
    order = F.struct((-F.unix_micros("placed.event_ts")).alias("back"), F.col("order_id"),
                     F.col("placed.amount").alias("amount"))
    # Orders come before clicks of their instant, and among themselves the smallest id comes last.
    placed = orders.select(F.col("placed.user_id").alias("user_id"), F.lit(None).cast("long").alias("click_id"),
                           F.lit(None).cast("long").alias("ad_id"), F.col("placed.event_ts").alias("ts"),
                           (-F.col("order_id") - 1).alias("turn"), order.alias("order"))
    nothing = F.lit(None).cast(placed.schema["order"].dataType)
    clicked = clicks.select("user_id", "click_id", "ad_id", F.col("click_ts").alias("ts"),
                            F.lit(2 ** 62).alias("turn"), nothing.alias("order"))
    known = clicked.filter(F.col("user_id").isNotNull()).unionByName(placed.filter("user_id is not null"))
    joined = last_value_before(known, ["user_id"], -F.unix_micros("ts"), "turn", "order", 24 * MICROS_PER_HOUR, "next")
    guests = clicked.filter(F.col("user_id").isNull()).withColumn("next", nothing)
    rows = joined.filter(F.col("click_id").isNotNull()).unionByName(guests)
    soon = -F.col("next.back") - F.unix_micros("ts") <= FOLLOWS_WITHIN
    return rows.select("click_id", "user_id", "ad_id", F.col("ts").alias("click_ts"),
                       F.when(soon, F.col("next.order_id")).alias("order_id"),
                       F.when(soon, F.timestamp_micros(-F.col("next.back"))).alias("order_ts"),
                       F.when(soon, F.col("next.amount")).alias("amount"))


def ad_click_order_stream(spark: SparkSession, source: str, run_dir: str, max_files: int | None = None) -> DataFrame:
    """Every ad click with the order that followed it, for all rows the two streams have brought so far.

    Each stream appends what a micro-batch brings to a log of its own: its clicks, and
    the earliest create event of each order. Rows of either may come in any order and any
    time later, which a join that forgets rows behind a watermark would lose. Batches are
    stored under their id, so after a restart none is missing or counted twice.
    """
    clicks = read_table_stream(spark, source, "ad_log", max_files).select("click_id", "user_id", "ad_id", "click_ts")
    created = read_table_stream(spark, source, "order_events", max_files).filter(F.col("event_type") == "create")

    def keep_clicks(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.distinct(), f"{run_dir}/clicks", batch_id)

    def keep_orders(batch: DataFrame, batch_id: int) -> None:
        placed = F.min(F.struct("event_ts", "event_id", "user_id", "amount")).alias("placed")
        write_batch(batch.groupBy("order_id").agg(placed), f"{run_dir}/orders", batch_id)

    run_available(clicks.writeStream.foreachBatch(keep_clicks), f"{run_dir}/checkpoints/clicks")
    run_available(created.writeStream.foreachBatch(keep_orders), f"{run_dir}/checkpoints/orders")
    orders = read_optional(spark, f"{run_dir}/orders", ORDERS).groupBy("order_id").agg(F.min("placed").alias("placed"))
    return following_orders(read_optional(spark, f"{run_dir}/clicks", CLICKS).drop("batch").distinct(), orders)


def stream_ad_click_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Which order, if any, followed each ad click within half an hour."""
    return ad_click_order_stream(spark, folder, table_root(spark, "stream_ad_click_orders"))
