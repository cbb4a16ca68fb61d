"""How many people use the shop, when traffic shifts, and what leads to purchases."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE
from emporium.functions.web import route
from emporium.operators.adjacent import neighbour_in_order
from emporium.operators.running import running_total
from emporium.operators.segments import level_segments
from emporium.operators.sessions import assign_sessions, summarise_sessions
from emporium.plans.behavior import SESSION_GAP_SECONDS, clean_rows
from emporium.plans.web import parsed_requests
from emporium.session import stored, table_root

# ------------------------------------------------------ concurrent visitors


def peak_visitors(sessions: DataFrame) -> DataFrame:
    """Per UTC date, the most sessions open at one instant and the first instant with so many.

    ``sessions`` has session_start and session_end, both included. A session adds
    one at its start and takes it off a microsecond after its end; the running sum of
    these changes is the number of open sessions. Sessions that run past midnight also put
    that instant on the list, so every date they touch has a row.
    """
    start, end = F.unix_micros("session_start"), F.unix_micros("session_end")
    first, last = F.floor(start / MICROS_PER_DAY), F.floor(end / MICROS_PER_DAY)

    def change(us, by: int):
        return F.struct(us.cast("long").alias("us"), F.lit(by).alias("change"))

    midnights = F.when(last > first, F.transform(F.sequence(first + 1, last), lambda day: change(day * MICROS_PER_DAY, 0)))
    changes = F.concat(F.array(change(start, 1), change(end + 1, -1)), F.coalesce(midnights, F.array().cast(
        "array<struct<us: bigint, change: int>>")))
    per_instant = (sessions.select(F.explode(changes).alias("_")).select("_.*").groupBy("us")
                   .agg(F.sum("change").alias("change")))
    open_now = running_total(per_instant, "us", "change", "visitors", MICROS_PER_MINUTE).filter("visitors > 0")
    day = F.date_from_unix_date(F.floor(F.col("us") / MICROS_PER_DAY).cast("int"))
    peak = open_now.groupBy(day.alias("event_date")).agg(F.max(F.struct("visitors", (-F.col("us")).alias("early"))).alias("p"))
    return peak.select("event_date", F.col("p.visitors").alias("peak_visitors"),
                       F.timestamp_micros(-F.col("p.early")).alias("peak_ts"))


def peak_concurrent_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's highest number of visitors in the app at the same time."""
    clean = clean_rows(spark, folder, "user_id", "device_id", "event_ts")
    visitor = F.when(F.col("user_id").isNull(), F.col("device_id"))
    keyed = clean.select("user_id", visitor.alias("guest"), "log_id", "event_ts")
    return peak_visitors(summarise_sessions(keyed, ["user_id", "guest"], "event_ts", "log_id", "event_ts",
                                            SESSION_GAP_SECONDS))


# ---------------------------------------------------------- traffic shifts

SHIFTS = "route string, measure string, segment_start timestamp, hours bigint, level double"


def level_shifts(parsed: DataFrame) -> DataFrame:
    """Per route, the stretches of hours with a steady load and a steady error rate.

    The load is compared with the route's mean at the same hour of day, so the daily
    rhythm is no shift. Requests are counted per route and hour first; what one task gets
    of a route is one row an hour, however busy it is.
    """
    hour = F.floor(F.unix_micros("req_ts") / MICROS_PER_HOUR)
    failed = F.count_if(F.col("status").between(500, 599))
    hourly = stored(parsed.groupBy(route("path").alias("route"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), failed.alias("errors")), "route-hours")
    first, last = hourly.agg(F.min("hour"), F.max("hour")).first()

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        hours = np.arange(first, last + 1)
        requests, errors = np.zeros(len(hours)), np.zeros(len(hours))
        requests[rows.hour - first], errors[rows.hour - first] = rows.requests, rows.errors
        usual = np.zeros(len(hours))
        for of_day in range(min(24, len(hours))):
            usual[of_day::24] = requests[of_day::24].mean()
        out = []
        for measure, counts, expected in (("load", requests, usual), ("errors", errors, requests)):
            used = np.flatnonzero(expected > 0)
            starts = level_segments(counts[used], expected[used], 2 * math.log(len(hours)))
            for start, end in zip(starts, [*starts[1:], len(used)]):
                part = used[start:end]
                out.append((rows.route.iloc[0], measure, pd.Timestamp(int(hours[part[0]]) * 3600, unit="s", tz="UTC"),
                            len(part), counts[part].sum() / expected[part].sum()))
        return pd.DataFrame(out, columns=["route", "measure", "segment_start", "hours", "level"])

    return hourly.groupBy("route").applyInPandas(shifts, SHIFTS)


def traffic_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """The hours at which the load or the error rate of a route shifted to a new level."""
    return level_shifts(parsed_requests(spark, folder))


# ---------------------------------------------------------------- channels

EFFECTS = "channel string, events bigint, removal_effect double, purchases_lost double"


def removal_effects(moves: pd.DataFrame) -> pd.DataFrame:
    """For each channel, the share of purchases lost if nobody came through it.

    ``moves`` counts moves between places (``source``, ``target``, ``n``): null is the start
    as a source, and as a target the end without a purchase; '' is the purchase.
    """
    channels = sorted(set(moves.target.dropna()) - {""})
    index = {channel: i for i, channel in enumerate(channels)}
    n = len(channels)
    counts, lost, bought = np.zeros((n + 1, n)), np.zeros(n + 1), np.zeros(n + 1)
    for source, target, count in moves[["source", "target", "n"]].itertuples(index=False, name=None):
        row = n if pd.isna(source) else index[source]  # the start comes last
        if pd.isna(target):
            lost[row] += count
        elif target == "":
            bought[row] += count
        else:
            counts[row, index[target]] += count
    total = np.maximum(counts.sum(axis=1) + lost + bought, 1)
    chance, buys = counts / total[:, None], bought / total

    def reached(chance: np.ndarray) -> float:
        return chance[n] @ np.linalg.solve(np.eye(n) - chance[:n], buys[:n])

    usual = reached(chance) if n and bought.sum() else 0.0
    rows = []
    for i, channel in enumerate(channels):
        effect = None
        if usual:
            without = chance.copy()
            without[:, i] = 0
            effect = min(1.0, max(0.0, 1 - reached(without) / usual))
        rows.append((channel, int(counts[:, i].sum()), effect, None if effect is None else effect * bought.sum()))
    return pd.DataFrame(rows, columns=["channel", "events", "removal_effect", "purchases_lost"]).astype(
        {"removal_effect": float, "purchases_lost": float}).replace({np.nan: None})


def channel_moves(clean: DataFrame) -> DataFrame:
    """How often users moved between channels on their way to a purchase: (source, target, n).

    A journey ends with a purchase or with the user's last event. A user's events are
    dealt over many tasks by day.
    """
    rows = clean.filter(F.col("user_id").isNotNull()).select(
        "user_id", "log_id", "event_ts", F.coalesce("channel", F.lit("unknown")).alias("channel"),
        (F.col("action") == "buy").alias("bought"))
    placed = neighbour_in_order(rows, ["user_id"], F.unix_micros("event_ts"), "log_id", ["channel", "bought"],
                                MICROS_PER_DAY)
    source = F.when(~F.col("prev_bought"), F.col("prev_channel"))
    moves = placed.groupBy(source.alias("source"), F.col("channel").alias("target")).agg(F.count(F.lit(1)).alias("n"))
    bought = placed.filter("bought").groupBy(F.col("channel").alias("source")).agg(F.count(F.lit(1)).alias("n"))
    last = placed.groupBy("user_id").agg(F.max(F.struct("event_ts", "log_id", "channel", "bought")).alias("last"))
    left = last.filter("not last.bought").groupBy(F.col("last.channel").alias("source")).agg(F.count(F.lit(1)).alias("n"))
    return (moves.unionByName(bought.select("source", F.lit("").alias("target"), "n"))
            .unionByName(left.select("source", F.lit(None).cast("string").alias("target"), "n")))


def channel_removal_effects(spark: SparkSession, folder: str) -> DataFrame:
    """How many purchases would be lost without each app channel.

    Users are taken to move between channels by chance, as often as they did. The number of
    moves between the few channels is all that leaves the cluster.
    """
    moves = channel_moves(clean_rows(spark, folder, "user_id", "event_ts", "channel", "action")).toPandas()
    return spark.createDataFrame(removal_effects(moves).itertuples(index=False, name=None), EFFECTS)


# ----------------------------------------------------- users of any range

SKETCH_SIZE = 14  # 2^14 hashes, 128 KB at most a date; estimates are off by about 0.8 %


def store_daily_users(clean: DataFrame, path: str) -> None:
    """Write one summary of the users active on each date; other dates' summaries stay."""
    daily = clean.filter("user_id is not null").groupBy("event_date").agg(
        F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("users"))
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path)


def users_of_ranges(daily: DataFrame) -> DataFrame:
    """Users active in each range of dates, and on both its ends, from the stored summaries alone.

    Summaries are merged for runs of 1, 2, 4, ... dates. Any range is two such runs, which may
    overlap, as a user in both counts once; so no answer merges more than two of them.
    """
    place = (F.row_number().over(Window.orderBy("event_date")) - 1).alias("i")  # one row a date
    days = stored(daily.select(place, "event_date", "users"), "range-days")
    runs, width, count = days.select("i", "users", F.lit(1).alias("width")), 1, days.count()
    every = runs
    while 2 * width <= count:
        later = runs.select((F.col("i") - width).alias("i"), F.col("users").alias("more"))
        width *= 2
        runs = stored(runs.join(later, "i").select("i", F.theta_union("users", "more", SKETCH_SIZE).alias("users"),
                                                   F.lit(width).alias("width")), "range-runs")
        every = every.unionByName(runs)
    ends = F.explode(F.sequence(F.col("i"), F.lit(max(count - 1, 0)))).alias("j")
    size = F.col("j") - F.col("i") + 1
    ranges = days.select("i", F.col("event_date").alias("from_date"), F.col("users").alias("first"), ends).withColumn(
        "width", F.pow(F.lit(2), F.floor(F.log2(size + 0.5))).cast("int"))
    last = days.select(F.col("i").alias("j"), F.col("event_date").alias("to_date"), F.col("users").alias("last"))
    left = every.withColumnRenamed("users", "head")
    right = every.select((F.col("i") + F.col("width") - 1).alias("j"), "width", F.col("users").alias("tail"))
    joined = ranges.join(last, "j").join(left, ["i", "width"]).join(right, ["j", "width"])
    return joined.select("from_date", "to_date",
                         F.theta_sketch_estimate(F.theta_union("head", "tail", SKETCH_SIZE)).cast("double").alias("users_estimate"),
                         F.theta_sketch_estimate(F.theta_intersection("first", "last")).cast("double").alias("both_estimate"))


def distinct_users_any_range(spark: SparkSession, folder: str) -> DataFrame:
    """About how many distinct users were active in any range of dates."""
    path = f"{table_root(spark, 'distinct_users_any_range')}/daily"
    store_daily_users(clean_rows(spark, folder, "event_date", "user_id"), path)
    return users_of_ranges(spark.read.parquet(path))


# ---------------------------------------------------------- purchase paths

def purchase_paths(clean: DataFrame) -> DataFrame:
    """(path, sessions): the actions of app sessions up to their first purchase, equal neighbours as one."""
    visitor = F.when(F.col("user_id").isNull(), F.col("device_id"))
    keyed = clean.select("user_id", visitor.alias("guest"), "log_id", "event_ts", "action")
    key = ["user_id", "guest", "session_start"]
    rows = assign_sessions(keyed, key[:2], "event_ts", "log_id", SESSION_GAP_SECONDS, prev_cols=["action"])
    changes = rows.filter("prev_action is null or action != prev_action").select(
        *key, F.struct("event_ts", "log_id", "action").alias("step"))
    steps = F.sort_array(F.collect_list("step"))["action"]
    whole = changes.groupBy(*key).agg(steps.alias("steps"), F.max(F.col("step.action") == "buy").alias("bought"))
    path = F.slice("steps", F.lit(1), F.array_position("steps", "buy").cast("int"))
    return whole.filter("bought").groupBy(path.alias("path")).agg(F.count(F.lit(1)).alias("sessions"))


def frequent_patterns(paths: DataFrame, percent: int = 1) -> DataFrame:
    """(pattern, sessions, share) of all action sequences that ``percent`` of the paths hold.

    Patterns grow backwards from the purchase, one action at a time. A path
    remembers the last place where a pattern fits, so the next action only has to occur before it.
    Only patterns that are common enough grow on, as longer ones are never more common.
    """
    paths = stored(paths, "purchase-paths")
    total = paths.agg(F.sum("sessions")).first()[0] or 0
    held = paths.select(F.col("path"), "sessions", F.lit("buy").alias("pattern"), F.size("path").alias("at"))
    found = None
    while True:
        before = F.slice("path", F.lit(1), F.col("at") - 1)
        longer = held.select("path", "sessions", "pattern", before.alias("before"), F.explode(F.array_distinct(before)).alias("action"))
        last = F.size("before") - F.array_position(F.reverse("before"), F.col("action")).cast("int") + 1
        grown = stored(longer.select("path", "sessions", F.concat_ws(" > ", "action", "pattern").alias("pattern"),
                                     last.alias("at")), "pattern-paths")
        common = stored(grown.groupBy("pattern").agg(F.sum("sessions").alias("sessions"))
                        .filter(F.col("sessions") * 100 >= total * percent), "patterns")
        found = common if found is None else found.unionByName(common)
        if common.isEmpty():
            return found.withColumn("share", F.col("sessions") / F.lit(total))
        held = grown.join(common.select("pattern"), "pattern", "left_semi")


def purchase_path_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Action sequences that commonly lead to a purchase within an app session."""
    return frequent_patterns(purchase_paths(clean_rows(spark, folder, "user_id", "device_id", "event_ts", "action")))
