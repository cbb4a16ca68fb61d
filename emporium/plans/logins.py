"""Login log jobs: streaks, silence, returning users and brute-force screens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.time import MICROS_PER_HOUR, utc_date, week_monday
from emporium.operators.runs import date_runs
from emporium.sources.tables import read_table


def login_dates(logins: DataFrame) -> DataFrame:
    """Distinct (user_id, login_date) of successful logins by known users."""
    ok = logins.filter((F.col("result") == "success") & F.col("user_id").isNotNull())
    return ok.select("user_id", utc_date("login_ts").alias("login_date")).distinct()


def streaks(logins: DataFrame, min_days: int = 3) -> DataFrame:
    runs = date_runs(login_dates(logins), ["user_id"], "login_date")
    return runs.filter(F.col("days") >= min_days).select(
        "user_id", F.col("run_start").alias("streak_start"), F.col("run_end").alias("streak_end"), "days")


def login_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of three or more consecutive login days."""
    return streaks(read_table(spark, folder, "login_log"))


def longest_streaks(logins: DataFrame) -> DataFrame:
    runs = date_runs(login_dates(logins), ["user_id"], "login_date")
    best = F.max(F.struct(F.col("days"), F.date_diff(F.lit("9999-12-31").cast("date"), "run_start").alias("_rev"),
                          F.col("run_start")))
    return (runs.groupBy("user_id")
            .agg(best.alias("_b"), F.sum("days").cast("long").alias("login_days"))
            .select("user_id", F.col("_b.days").cast("int").alias("longest_days"),
                    F.col("_b.run_start").alias("longest_start"), "login_days"))


def longest_login_streak(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's longest run of consecutive login days."""
    return longest_streaks(read_table(spark, folder, "login_log"))


def one_day_users(logins: DataFrame, quiet_days: int = 7) -> DataFrame:
    ref = logins.agg(F.max(utc_date("login_ts"))).scalar()
    ok = logins.filter((F.col("result") == "success") & F.col("user_id").isNotNull())
    per = (ok.groupBy("user_id")
           .agg(F.min(utc_date("login_ts")).alias("only_date"), F.max(utc_date("login_ts")).alias("_last"),
                F.count(F.lit(1)).alias("logins")))
    return (per.filter((F.col("only_date") == F.col("_last")) & (F.col("only_date") <= F.date_sub(ref, quiet_days)))
            .select("user_id", "only_date", "logins"))


def silent_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose logins fall on one day at least a week before the data ends."""
    return one_day_users(read_table(spark, folder, "login_log"))


def returning_weekly(logins: DataFrame) -> DataFrame:
    weeks = login_dates(logins).select("user_id", week_monday("login_date").alias("week_start")).distinct()
    w = Window.partitionBy("user_id").orderBy("week_start")
    tagged = weeks.withColumn("_prev", F.lag("week_start").over(w))
    returning = F.col("_prev").isNotNull() & (F.col("_prev") < F.date_sub("week_start", 7))
    return (tagged.groupBy("week_start")
            .agg(F.count(F.lit(1)).alias("active_users"), F.count(F.when(returning, 1)).alias("returning_users"),
                 F.count(F.when(F.col("_prev").isNull(), 1)).alias("new_active")))


def returning_users_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly active, returning (skipped last week) and first-time active users."""
    return returning_weekly(read_table(spark, folder, "login_log"))


def brute_force_ips(logins: DataFrame, min_accounts: int = 3) -> DataFrame:
    fails = logins.filter(F.col("result") == "fail")
    return (fails.groupBy("ip", utc_date("login_ts").alias("login_date"))
            .agg(F.count_distinct("user_id").alias("accounts"), F.count(F.lit(1)).alias("fails"),
                 F.min("login_ts").alias("first_ts"), F.max("login_ts").alias("last_ts"))
            .filter(F.col("accounts") >= min_accounts))


def brute_force_ip_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses failing logins against three or more accounts in a day."""
    return brute_force_ips(read_table(spark, folder, "login_log"))


def device_logins(logins: DataFrame) -> DataFrame:
    """Per UTC date and device type: attempts, successes, failures, failure rate and users logged in.

    A missing device type is reported as 'unknown' rather than dropped, so the
    day's attempts add up across devices.
    """
    device = F.coalesce(F.col("device_type"), F.lit("unknown"))
    ok = F.col("result") == "success"
    return (logins.groupBy(utc_date("login_ts").alias("login_date"), device.alias("device_type"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(ok, 1)).alias("successes"),
                 F.count(F.when(F.col("result") == "fail", 1)).alias("failures"),
                 F.count_distinct(F.when(ok, F.col("user_id"))).alias("users"))
            .withColumn("fail_rate", F.col("failures") / F.col("attempts")))


def login_device_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily login attempts, failures and users per device type (web, android, ios, mini program)."""
    return device_logins(read_table(spark, folder, "login_log"))


def logins_by_hour(logins: DataFrame) -> DataFrame:
    """Per UTC hour of day (0-23): successful logins, users logging in and failed attempts."""
    hour = F.pmod(F.floor(F.unix_micros("login_ts") / MICROS_PER_HOUR), F.lit(24)).cast("int")
    ok = F.col("result") == "success"
    return (logins.filter(F.col("login_ts").isNotNull()).groupBy(hour.alias("hour"))
            .agg(F.count(F.when(ok, 1)).alias("logins"),
                 F.count_distinct(F.when(ok, F.col("user_id"))).alias("users"),
                 F.count(F.when(F.col("result") == "fail", 1)).alias("failures")))


def login_hour_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """When users log in: logins, users and failures per hour of the day (UTC)."""
    return logins_by_hour(read_table(spark, folder, "login_log"))
