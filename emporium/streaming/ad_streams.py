"""Ad click stream: daily click blacklist and clean per-province click counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.time import utc_date
from emporium.session import table_root
from emporium.sources.tables import read_table_stream
from emporium.streaming.sinks import (BatchLog, folded_snapshot, on_dates, read_keyed_snapshot, read_optional,
                                      run_available, write_keyed_snapshot)

BLACKLIST_CLICKS = 100
CLICK_COLUMNS = ("click_id", "click_ts", "user_id", "ad_id", "province", "city")
STORED_SCHEMA = ("click_id bigint, click_ts timestamp, user_id bigint, ad_id bigint, province string, city string, "
                 "batch int, click_date date")
BLACKLIST_SCHEMA = "user_id bigint, ad_id bigint, click_date date, clicks bigint, listed_at timestamp"
BLACKLIST_KEY = "user_id bigint, ad_id bigint, click_date date"
COUNTS_SCHEMA = "user_id bigint, click_date date, province string, city string, ad_id bigint, clicks bigint"


def blacklist_rows(clicks: DataFrame, threshold: int = BLACKLIST_CLICKS) -> DataFrame:
    """(user, ad, date) reaching ``threshold`` clicks, with the time of the threshold-th click."""
    known = clicks.filter(F.col("user_id").isNotNull())
    counts = known.groupBy("user_id", "ad_id", "click_date").agg(F.count(F.lit(1)).alias("clicks"))
    hot = counts.filter(F.col("clicks") >= threshold)
    w = Window.partitionBy("user_id", "ad_id", "click_date").orderBy("click_ts", "click_id")
    nth = (known.join(hot.select("user_id", "ad_id", "click_date"), ["user_id", "ad_id", "click_date"], "left_semi")
           .withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == threshold)
           .select("user_id", "ad_id", "click_date", F.col("click_ts").alias("listed_at")))
    return hot.join(nth, ["user_id", "ad_id", "click_date"]).select("user_id", "ad_id", "click_date", "clicks",
                                                                     "listed_at")


def click_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per user, date, place and ad."""
    province = F.coalesce(F.lower(F.regexp_replace("province", r"^\s+|\s+$", "")), F.lit("unknown"))
    return (clicks.groupBy("user_id", "click_date", province.alias("province"),
                           F.coalesce("city", F.lit("unknown")).alias("city"), "ad_id")
            .agg(F.count(F.lit(1)).alias("clicks")))


def province_counts(counts: DataFrame, blacklisted_users: DataFrame) -> DataFrame:
    """Clicks per date, place and ad, from counts per user, without blacklisted users."""
    kept = counts.join(blacklisted_users, "user_id", "left_anti")
    return kept.groupBy("click_date", "province", "city", "ad_id").agg(F.sum("clicks").alias("clicks"))


def ad_click_stream(spark: SparkSession, source: str, run_dir: str, max_files: int | None = None) -> BatchLog:
    """Store each click once, count clicks per user, and keep the blacklist current.

    Per batch: new clicks (click_id not stored yet) are stored by click date
    and counted; blacklist entries are recomputed for the (user, ad, date)
    keys the batch touched. Only the batch's dates are read. Counts are kept
    per user, so a user blacklisted later is left out on read. All writes
    are keyed by batch id, so the tables survive restarts and a replayed
    batch replaces its own output. Returns the log of counts and blacklist entries,
    which is folded between runs once it is long.
    """
    stream = read_table_stream(spark, source, "ad_log", max_files).select(*CLICK_COLUMNS)
    store, log = f"{run_dir}/clicks", BatchLog(spark, run_dir)

    def sink(df: DataFrame, batch_id: int) -> None:
        rows = df.dropDuplicates(["click_id"]).withColumn("click_date", utc_date("click_ts")).cache()
        stored = read_optional(spark, store, STORED_SCHEMA).filter(F.col("batch") != batch_id).drop("batch")
        stored = on_dates(stored, rows.select("click_date"))  # a copy repeats click_ts, hence its date
        new = rows.join(stored.select("click_id"), "click_id", "left_anti")
        new.write.mode("overwrite").partitionBy("click_date").parquet(f"{store}/batch={batch_id}")
        # read the batch's stored clicks back rather than recomputing the anti-join for every use
        new_rows = spark.read.schema(STORED_SCHEMA.replace(", batch int", "")).parquet(f"{store}/batch={batch_id}") \
            .select(*CLICK_COLUMNS, "click_date")
        log.write("click_counts", click_counts(new_rows), batch_id)

        keys = rows.filter(F.col("user_id").isNotNull()).select("user_id", "ad_id", "click_date").distinct()
        touched = stored.unionByName(new_rows).join(keys, ["user_id", "ad_id", "click_date"], "left_semi")
        write_keyed_snapshot(log, "blacklist", blacklist_rows(touched), keys, batch_id)
        rows.unpersist()

    run_available(stream.writeStream.foreachBatch(sink), f"{run_dir}/checkpoints/ads")
    if log.is_long():
        counts = log.read("click_counts", COUNTS_SCHEMA)
        total = counts.groupBy("user_id", "click_date", "province", "city", "ad_id").agg(F.sum("clicks").alias("clicks"))
        log.fold({"click_counts": total} | folded_snapshot("blacklist", read_blacklist(log),
                                                           ["user_id", "ad_id", "click_date"]))
    return log


def read_blacklist(log: BatchLog) -> DataFrame:
    return read_keyed_snapshot(log, "blacklist", ["user_id", "ad_id", "click_date"], BLACKLIST_SCHEMA, BLACKLIST_KEY)


def blacklist_stream(spark: SparkSession, source: str, run_dir: str, max_files: int | None = None) -> DataFrame:
    return read_blacklist(ad_click_stream(spark, source, run_dir, max_files))


def province_count_stream(spark: SparkSession, source: str, run_dir: str, max_files: int | None = None) -> DataFrame:
    log = ad_click_stream(spark, source, run_dir, max_files)
    counts = log.read("click_counts", COUNTS_SCHEMA).filter(F.col("click_date").isNotNull())
    return province_counts(counts, read_blacklist(log).select("user_id").distinct())


def stream_ad_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Users clicking one ad 100 or more times in a day, kept in a persistent table."""
    return blacklist_stream(spark, folder, table_root(spark, "stream_ad_blacklist"))


def stream_ad_province_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily clicks per province, city and ad without blacklisted users."""
    return province_count_stream(spark, folder, table_root(spark, "stream_ad_province_counts"))
