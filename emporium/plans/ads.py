"""Ad click reports over the whole click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.time import MICROS_PER_HOUR, utc_date, utc_hour
from emporium.operators.adjacent import last_value_before
from emporium.operators.dedup import drop_copies
from emporium.operators.ranking import top_n_per_group
from emporium.plans.orders import order_events
from emporium.sources.tables import read_table
from emporium.streaming.ad_streams import BLACKLIST_CLICKS, CLICK_COLUMNS, click_counts, province_counts


def clean_clicks(raw: DataFrame) -> DataFrame:
    """One row per click (redelivered copies repeat the whole row) with its UTC date."""
    return drop_copies(raw.select(*CLICK_COLUMNS)).withColumn("click_date", utc_date("click_ts"))


def blacklisted_users(clicks: DataFrame, threshold: int = BLACKLIST_CLICKS) -> DataFrame:
    """Users who clicked one ad ``threshold`` or more times on some day."""
    per = (clicks.filter(F.col("user_id").isNotNull()).groupBy("user_id", "ad_id", "click_date")
           .agg(F.count(F.lit(1)).alias("_n")))
    return per.filter(F.col("_n") >= threshold).select("user_id").distinct()


def top_ads_by_province(clicks: DataFrame, n: int = 3) -> DataFrame:
    """Per day and province, the n ads with the most clicks from users never blacklisted.

    Counts are those of the province click report (province text trimmed
    and lower-cased, missing ones as 'unknown') summed over cities; ties go
    to the smaller ad id.
    """
    per_city = province_counts(click_counts(clicks), blacklisted_users(clicks))
    per = per_city.groupBy("click_date", "province", "ad_id").agg(F.sum("clicks").alias("clicks"))
    ranked = top_n_per_group(per, ["click_date", "province"], [F.col("clicks").desc(), F.col("ad_id")], n)
    return ranked.select("click_date", "province", F.col("rank").cast("int"), "ad_id", "clicks")


def ad_top3_by_province_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Three most clicked ads per province and day, blacklisted users excluded."""
    return top_ads_by_province(clean_clicks(read_table(spark, folder, "ad_log")))


def hourly_ad_clicks(clicks: DataFrame) -> DataFrame:
    """Per UTC hour and ad: clicks, distinct known clickers and clicks by guests.

    The hourly click trend of each ad, the batch view of an ad's live click
    curve. One aggregate on (hour, ad), combined map-side, so a heavily
    clicked ad costs one buffer per task before the shuffle.
    """
    return (clicks.groupBy(utc_hour("click_ts").alias("hour_start"), "ad_id")
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.count_distinct("user_id").alias("users"),
                 F.count(F.when(F.col("user_id").isNull(), 1)).alias("guest_clicks")))


def ad_clicks_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly clicks, clickers and guest clicks per ad over the deduplicated click log."""
    return hourly_ad_clicks(clean_clicks(read_table(spark, folder, "ad_log")))


def credit_orders(clicks: DataFrame, events: DataFrame) -> DataFrame:
    """Paid orders per ad that their buyer clicked last before paying; a null ad holds the orders without one.

    Clicks and payments are one timeline per user. At equal times the payment
    comes first, as only earlier clicks count.
    """
    pays = (events.filter(F.col("event_type") == "pay").groupBy("order_id")
            .agg(F.min(F.struct("event_ts", "event_id", "user_id", "amount")).alias("p"))
            .select("p.user_id", F.col("p.event_ts").alias("ts"), F.lit(-1).cast("long").alias("click_id"),
                    F.lit(None).cast(clicks.schema["ad_id"].dataType).alias("ad_id"), "order_id", "p.amount"))
    known = clicks.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.col("click_ts").alias("ts"), "click_id", "ad_id", F.lit(None).cast("long").alias("order_id"),
        F.lit(None).cast("decimal(12,2)").alias("amount"))
    credited = last_value_before(pays.unionByName(known), ["user_id"], F.unix_micros("ts"), "click_id", "ad_id",
                                 24 * MICROS_PER_HOUR, "last_ad").filter(F.col("order_id").isNotNull())
    sales = credited.select(F.col("last_ad").alias("ad_id"), F.lit(0).cast("long").alias("click"), "order_id", "user_id",
                            "amount")
    shown = clicks.groupBy("ad_id").agg(F.count(F.lit(1)).alias("click")).select(
        "ad_id", "click", F.lit(None).cast("long").alias("order_id"), F.lit(None).cast("long").alias("user_id"),
        F.lit(None).cast("decimal(12,2)").alias("amount"))
    return (sales.unionByName(shown).groupBy("ad_id")
            .agg(F.sum("click").alias("clicks"), F.count("order_id").alias("orders"),
                 F.count_distinct("user_id").alias("buyers"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("amount")))


def ad_order_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Which ads bring sales: orders, buyers and amount by the last ad clicked before paying."""
    clicks = drop_copies(read_table(spark, folder, "ad_log").select("click_id", "click_ts", "user_id", "ad_id"))
    return credit_orders(clicks, order_events(spark, folder, ("order_id", "user_id", "event_type", "amount", "event_ts")))
