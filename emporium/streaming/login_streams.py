"""Login stream: alerts on quick consecutive failures of one account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND, utc_date
from emporium.operators.adjacent import neighbour_in_order
from emporium.session import table_root
from emporium.sources.tables import read_table_stream
from emporium.streaming.sinks import (BatchLog, folded_snapshot, on_dates, read_keyed_snapshot, read_optional,
                                      run_available, write_keyed_snapshot)

ALERT_WINDOW_MICROS = 2 * MICROS_PER_SECOND
LOGIN_COLUMNS = ("login_id", "user_id", "ip", "result", "login_ts")
STORED_SCHEMA = "login_id bigint, user_id bigint, ip string, result string, login_ts timestamp, batch int, login_date date"
ALERT_SCHEMA = ("user_id bigint, first_login_id bigint, second_login_id bigint, first_fail_ts timestamp, "
                "second_fail_ts timestamp, ip string, login_date date")


def fail_pairs(attempts: DataFrame) -> DataFrame:
    """Adjacent attempts of a user, both failed, the second at most 2 seconds after the first.

    Attempts are ordered by (login_ts, login_id); ``ip`` is the second
    attempt's address, where the alert fires.
    """
    rows = attempts.select("user_id", "login_id", "login_ts", "result", "ip", "login_date")
    prev = (neighbour_in_order(rows, ["user_id"], F.unix_micros("login_ts"), "login_id",
                               ["login_id", "login_ts", "result"], MICROS_PER_HOUR)
            .withColumnRenamed("prev_login_id", "_pid").withColumnRenamed("prev_login_ts", "_pts")
            .withColumnRenamed("prev_result", "_pres"))
    hit = ((F.col("result") == "fail") & (F.col("_pres") == "fail")
           & (F.unix_micros("login_ts") - F.unix_micros("_pts") <= ALERT_WINDOW_MICROS))
    return prev.filter(hit).select("user_id", F.col("_pid").alias("first_login_id"),
                                   F.col("login_id").alias("second_login_id"), F.col("_pts").alias("first_fail_ts"),
                                   F.col("login_ts").alias("second_fail_ts"), "ip", "login_date")


def login_alert_stream(spark: SparkSession, source: str, run_dir: str, max_files: int | None = None) -> DataFrame:
    """Alerts recomputed per (user, day) touched by each batch.

    A pair's two attempts are at most 2 seconds apart, and nothing lies
    between adjacent attempts, so a day's pairs depend only on that day and
    the day before. Each batch stores its attempts by date, then rebuilds the
    alerts of the (user, date) keys it touched, including the next date when
    an attempt falls within 2 seconds of midnight. Out-of-order arrival
    therefore never leaves a stale or missing alert.
    """
    stream = read_table_stream(spark, source, "login_log", max_files).select(*LOGIN_COLUMNS)
    store, log = f"{run_dir}/attempts", BatchLog(spark, run_dir)

    def sink(df: DataFrame, batch_id: int) -> None:
        rows = (df.filter(F.col("user_id").isNotNull()).dropDuplicates(["login_id"])
                .withColumn("login_date", utc_date("login_ts")).cache())
        rows.write.mode("overwrite").partitionBy("login_date").parquet(f"{store}/batch={batch_id}")
        keys = (rows.select("user_id", "login_date")
                .unionByName(rows.select("user_id", utc_date(F.timestamp_micros(
                    F.unix_micros("login_ts") + ALERT_WINDOW_MICROS)).alias("login_date")))
                .distinct())
        span = (keys.unionByName(keys.select("user_id", F.date_sub("login_date", 1).alias("login_date")))
                .distinct())
        stored = on_dates(read_optional(spark, store, STORED_SCHEMA).drop("batch"), span.select("login_date"))
        attempts = stored.join(span, ["user_id", "login_date"], "left_semi").dropDuplicates(["login_id"])
        alerts = fail_pairs(attempts).join(keys, ["user_id", "login_date"], "left_semi")
        write_keyed_snapshot(log, "alerts", alerts, keys, batch_id)
        rows.unpersist()

    run_available(stream.writeStream.foreachBatch(sink), f"{run_dir}/checkpoints/logins")
    if log.is_long():
        log.fold(folded_snapshot("alerts", _read_alerts(log), ["user_id", "login_date"]))
    return _read_alerts(log).drop("login_date")


def _read_alerts(log: BatchLog) -> DataFrame:
    return read_keyed_snapshot(log, "alerts", ["user_id", "login_date"], ALERT_SCHEMA, "user_id bigint, login_date date")


def stream_login_fail_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Two failed logins of one account within two seconds."""
    return login_alert_stream(spark, folder, table_root(spark, "stream_login_fail_alert"))
