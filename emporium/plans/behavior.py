"""App behaviour log jobs: cleaning, traffic, users, funnels, sessions, search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.text import normalize_keyword
from emporium.functions.time import (MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, seconds_between, utc_date,
                                     utc_hour, utc_minute)
from emporium.functions.web import ipv4_number
from emporium.operators.adjacent import last_value_before
from emporium.operators.dedup import drop_copies
from emporium.operators.interval_join import range_lookup
from emporium.operators.percentiles import exact_percentiles
from emporium.operators.ranking import global_row_number, top_n, top_n_per_group
from emporium.operators.sessions import assign_sessions
from emporium.operators.sketches import bernoulli_sample, heavy_hitter_candidates
from emporium.plans.tables import write_by_date
from emporium.session import new_run_dir
from emporium.sources.tables import read_table

VALID_ACTIONS = ("pv", "fav", "cart", "buy")
CLEAN_COLUMNS = ("log_id", "user_id", "device_id", "goods_id", "category_id", "action", "event_ts",
                 "recv_ts", "event_date", "channel", "ip", "props")
# Device clocks are trusted from 7 days before to 1 minute after receipt.
MAX_CLOCK_BEHIND_MICROS = 7 * MICROS_PER_DAY
MAX_CLOCK_AHEAD_MICROS = MICROS_PER_MINUTE


def normalized_action():
    return F.lower(F.regexp_replace(F.col("action"), r"^\s+|\s+$", ""))


def _validated(raw: DataFrame) -> DataFrame:
    """Raw rows with the normalised action and a rejection reason (null when valid)."""
    lag = F.unix_micros("recv_ts") - F.unix_micros("event_ts")
    act = normalized_action()
    reason = (F.when(act.isNull() | ~act.isin(*VALID_ACTIONS), F.lit("unknown_action"))
              .when(F.col("event_ts").isNull() | F.col("recv_ts").isNull(), F.lit("missing_time"))
              .when((lag > MAX_CLOCK_BEHIND_MICROS) | (lag < -MAX_CLOCK_AHEAD_MICROS), F.lit("bad_clock")))
    return raw.withColumn("_reason", reason).withColumn("action", act)


def clean_behavior(raw: DataFrame, columns=CLEAN_COLUMNS) -> DataFrame:
    """One valid row per log_id with normalised action and UTC event_date.

    ``columns`` are the clean columns a job needs (log_id is always kept).
    Copies of a log_id are identical rows, so their projections are too and
    a DISTINCT over (log_id, columns) leaves one row per event: a hash
    aggregate over only the needed columns, so the Parquet scan stays
    narrow. Validation runs before the shuffle, so rejected rows never move.
    """
    wanted = list(dict.fromkeys(["log_id", *columns]))
    v = _validated(raw).filter(F.col("_reason").isNull()).withColumn("event_date", utc_date("event_ts"))
    return drop_copies(v.select(*wanted))


def behavior_quarantine(raw: DataFrame) -> DataFrame:
    """Rejected events (one per log_id) with the stored action and a reason."""
    v = _validated(raw.withColumn("raw_action", F.col("action"))).filter(F.col("_reason").isNotNull())
    return drop_copies(v).select("log_id", "user_id", "device_id", "goods_id", "raw_action",
                                           "event_ts", "recv_ts", F.col("_reason").alias("reason"))


def clean_rows(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Clean behaviour rows of the table in ``folder``, limited to ``columns`` when given."""
    return clean_behavior(read_table(spark, folder, "behavior_log"), columns or CLEAN_COLUMNS)


def write_clean_behavior(raw: DataFrame, out: str) -> tuple[str, str]:
    """Write clean events by event_date and rejected ones aside.

    The whole output is rebuilt from the input, so a rerun after a stop or
    over input with repeated rows leaves the same table.
    """
    write_by_date(clean_behavior(raw), f"{out}/events", "event_date")
    behavior_quarantine(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    return f"{out}/events", f"{out}/quarantine"


def ingest_behavior_log(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated, validated behaviour table written by event date."""
    out = new_run_dir(spark, "ingest_behavior_log")
    events, _ = write_clean_behavior(read_table(spark, folder, "behavior_log"), out)
    return spark.read.parquet(events).select(*CLEAN_COLUMNS)


def _users(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("user_id").isNotNull())


def _pv(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("action") == "pv")


# ---------------------------------------------------------------- traffic

def hourly_views(clean: DataFrame) -> DataFrame:
    return (_pv(clean).groupBy(utc_hour("event_ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv"),
                 F.count_distinct("device_id").alias("devices")))


def hourly_pv_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Page views, users and devices per UTC hour."""
    return hourly_views(clean_rows(spark, folder, "action", "event_ts", "user_id", "device_id"))


def channel_stats(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("event_date", F.coalesce("channel", F.lit("unknown")).alias("channel"))
            .agg(F.count_distinct("user_id").alias("users"), F.count_distinct("device_id").alias("devices"),
                 F.count(F.when(F.col("action") == "pv", 1)).alias("pv"),
                 F.count(F.when(F.col("action") == "buy", 1)).alias("buys")))


def channel_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily users, devices, views and purchases per distribution channel."""
    return channel_stats(clean_rows(spark, folder, "event_date", "channel", "user_id", "device_id", "action"))


SOURCE_ACTIONS = ("pv", "cart", "buy")


def source_stats(clean: DataFrame) -> DataFrame:
    """Per day and in-app traffic source: page views, viewing users, and the carts and purchases it led to.

    A view's source is the ``src`` field of its props JSON text (only that
    field is parsed); props that is missing, not a JSON object or without
    src gives 'unknown'. Carts and purchases carry no source, so each is
    attributed to the source of the same visitor's latest earlier view of
    the same goods item (visitor: the user, or the device for guests), or
    to 'none' when there is no such view. The lookup runs per (visitor,
    goods) and hour with a per-pair chain across hours, so a hot pair never
    sorts in one task.
    """
    src = F.coalesce(F.from_json(F.col("props"), "src string")["src"], F.lit("unknown"))
    act = F.col("action")
    rows = (clean.filter(act.isin(*SOURCE_ACTIONS))
            .select("event_date", "event_ts", "log_id", "user_id", "goods_id", "action",
                    F.when(F.col("user_id").isNull(), F.col("device_id")).alias("_guest"),
                    F.when(act == "pv", src).alias("_src")))
    touched = last_value_before(rows, ["user_id", "_guest", "goods_id"], F.unix_micros("event_ts"), "log_id",
                                "_src", MICROS_PER_HOUR, "_touch")
    source = F.when(act == "pv", F.col("_src")).otherwise(F.coalesce(F.col("_touch"), F.lit("none")))
    return (touched.groupBy("event_date", source.alias("source"))
            .agg(F.count(F.when(act == "pv", 1)).alias("pv"),
                 F.count_distinct(F.when(act == "pv", F.col("user_id"))).alias("uv"),
                 F.count(F.when(act == "cart", 1)).alias("cart"),
                 F.count(F.when(act == "buy", 1)).alias("buy")))


def traffic_source_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily views and users per in-app traffic source, with the carts and purchases each source led to."""
    return source_stats(clean_rows(spark, folder, "event_date", "event_ts", "user_id", "device_id", "goods_id",
                                   "action", "props"))


# ------------------------------------------------------------------ users

def active_users(clean: DataFrame) -> DataFrame:
    """Daily, trailing 7-date and trailing 30-date distinct active users.

    Each distinct (user, date) is fanned out to the 30 dates whose windows it
    falls in; the fan-out is a constant factor on user-days, not on events.
    """
    days = _users(clean).select("user_id", "event_date").distinct()
    dates = days.select("event_date").distinct()
    spread = days.select("user_id", F.col("event_date").alias("_active"),
                         F.explode(F.sequence(F.lit(0), F.lit(29))).alias("_k"))
    spread = spread.select("user_id", F.date_add("_active", F.col("_k")).alias("event_date"), "_k")
    counts = (spread.join(dates, "event_date", "left_semi").groupBy("event_date")
              .agg(F.count_distinct(F.when(F.col("_k") == 0, F.col("user_id"))).alias("dau"),
                   F.count_distinct(F.when(F.col("_k") < 7, F.col("user_id"))).alias("wau"),
                   F.count_distinct("user_id").alias("mau")))
    return counts.select("event_date", "dau", "wau", "mau")


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """DAU with trailing 7-day and 30-day active users."""
    return active_users(clean_rows(spark, folder, "user_id", "event_date"))


def first_dates(clean: DataFrame) -> DataFrame:
    return _users(clean).groupBy("user_id").agg(F.min("event_date").alias("first_date"))


def new_users(clean: DataFrame) -> DataFrame:
    per = first_dates(clean).groupBy("first_date").agg(F.count(F.lit(1)).alias("new_users"))
    w = Window.orderBy("first_date").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("total_users", F.sum("new_users").over(w))


def new_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """First-seen users per day and the running total."""
    return new_users(clean_rows(spark, folder, "user_id", "event_date"))


RETENTION_DAYS = (1, 3, 7, 14)


def retention(clean: DataFrame, days=RETENTION_DAYS) -> DataFrame:
    firsts = first_dates(clean)
    active = _users(clean).select("user_id", "event_date").distinct()
    last_date = clean.agg(F.max("event_date")).scalar()
    gaps = (active.join(firsts, "user_id")
            .withColumn("day_n", F.datediff("event_date", "first_date"))
            .filter(F.col("day_n").isin(*days))
            .groupBy(F.col("first_date").alias("cohort_date"), "day_n")
            .agg(F.count(F.lit(1)).alias("retained")))
    cohorts = firsts.groupBy(F.col("first_date").alias("cohort_date")).agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = (cohorts.select("cohort_date", "cohort_size",
                           F.explode(F.array(*[F.lit(d) for d in days])).alias("day_n"))
            .filter(F.date_add("cohort_date", F.col("day_n")) <= last_date))
    return (grid.join(gaps, ["cohort_date", "day_n"], "left")
            .select("cohort_date", F.col("day_n").cast("int"), "cohort_size",
                    F.coalesce("retained", F.lit(0)).cast("long").alias("retained"))
            .withColumn("rate", F.col("retained") / F.col("cohort_size")))


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Day-1/3/7/14 retention by first-seen cohort."""
    return retention(clean_rows(spark, folder, "user_id", "event_date"))


def funnel(clean: DataFrame) -> DataFrame:
    per_user = (_users(clean).groupBy("event_date", "user_id")
                .agg(F.max(F.col("action") == "pv").alias("_pv"), F.max(F.col("action") == "cart").alias("_cart"),
                     F.max(F.col("action") == "buy").alias("_buy")))
    return (per_user.groupBy("event_date")
            .agg(F.count(F.when(F.col("_pv"), 1)).alias("pv_users"),
                 F.count(F.when(F.col("_pv") & F.col("_cart"), 1)).alias("cart_users"),
                 F.count(F.when(F.col("_pv") & F.col("_cart") & F.col("_buy"), 1)).alias("buy_users"))
            .filter(F.col("pv_users") > 0))


def conversion_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily users who viewed, viewed and carted, and viewed, carted and bought."""
    return funnel(clean_rows(spark, folder, "event_date", "user_id", "action"))


def goods_conversion(clean: DataFrame) -> DataFrame:
    u = _users(clean)
    return (u.groupBy("goods_id")
            .agg(F.count_distinct(F.when(F.col("action") == "pv", F.col("user_id"))).alias("viewers"),
                 F.count_distinct(F.when(F.col("action") == "buy", F.col("user_id"))).alias("buyers"))
            .withColumn("rate", F.when(F.col("viewers") > 0, F.col("buyers") / F.col("viewers"))))


def goods_conversion_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per goods item, buyers over viewers."""
    return goods_conversion(clean_rows(spark, folder, "goods_id", "user_id", "action"))


BOT_EVENTS_PER_MINUTE = 30


def bot_users(clean: DataFrame, threshold: int = BOT_EVENTS_PER_MINUTE) -> DataFrame:
    per_min = (_users(clean).groupBy("user_id", utc_minute("event_ts").alias("minute"))
               .agg(F.count(F.lit(1)).alias("events")))
    hot = per_min.filter(F.col("events") >= threshold)
    return (hot.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("flagged_minutes"),
                 F.max(F.struct("events", (-F.unix_micros("minute")).alias("_neg"))).alias("_peak"))
            .select("user_id", "flagged_minutes", F.col("_peak.events").alias("peak_events"),
                    F.timestamp_micros(-F.col("_peak._neg")).alias("peak_minute")))


def bot_user_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with minutes of 30 or more events, written as a blocklist table."""
    out = new_run_dir(spark, "bot_user_detection")
    bot_users(clean_rows(spark, folder, "user_id", "event_ts")).write.mode("overwrite").parquet(f"{out}/blocklist")
    return spark.read.parquet(f"{out}/blocklist")


# ------------------------------------------------------------------ goods

def goods_dim_lookup(spark: SparkSession, folder: str) -> DataFrame:
    from emporium.plans.dims import goods_dimension
    return goods_dimension(read_table(spark, folder, "goods"), read_table(spark, folder, "category"))


def category_top_goods(clean: DataFrame, goods_dim: DataFrame, n: int = 3) -> DataFrame:
    cats = goods_dim.select("goods_id", "cat1_id").filter(F.col("cat1_id").isNotNull())
    per = (_pv(clean).groupBy("event_date", "goods_id").agg(F.count(F.lit(1)).alias("pv"))
           .join(cats, "goods_id"))
    ranked = top_n_per_group(per, ["event_date", "cat1_id"], [F.col("pv").desc(), F.col("goods_id")], n)
    return ranked.select("event_date", "cat1_id", F.col("rank").cast("int"), "goods_id", "pv")


def category_topn_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Top three viewed goods per level-1 category and day."""
    return category_top_goods(clean_rows(spark, folder, "event_date", "goods_id", "action"),
                              goods_dim_lookup(spark, folder))


HOT_CATEGORY_ACTIONS = ("pv", "cart", "buy")


def hot_categories(clean: DataFrame, goods_dim: DataFrame, n: int = 10) -> DataFrame:
    """The n level-3 categories with the most views; ties go to carts, then purchases.

    Actions are counted per goods item first, so the hot goods item is
    combined map-side and only one row per goods item meets the goods
    dimension. Categories come from the dimension, not from the
    client-sent id, which can be stale.
    """
    acts = clean.filter(F.col("action").isin(*HOT_CATEGORY_ACTIONS))
    per_goods = acts.groupBy("goods_id").agg(
        *[F.count(F.when(F.col("action") == a, 1)).alias(a) for a in HOT_CATEGORY_ACTIONS])
    cats = goods_dim.select("goods_id", "cat3_id", "cat3_name").filter(F.col("cat3_id").isNotNull())
    per_cat = (per_goods.join(cats, "goods_id").groupBy("cat3_id", "cat3_name")
               .agg(*[F.sum(a).alias(a) for a in HOT_CATEGORY_ACTIONS]))
    order = [F.col("pv").desc(), F.col("cart").desc(), F.col("buy").desc(), F.col("cat3_id")]
    return top_n(per_cat, order, n).select(F.col("rank").cast("int"), "cat3_id", "cat3_name", *HOT_CATEGORY_ACTIONS)


def top_hot_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Ten hottest level-3 categories over the whole log by views, carts and purchases."""
    return hot_categories(clean_rows(spark, folder, "goods_id", "action"), goods_dim_lookup(spark, folder))


def _share_of_views(count_col: str):
    return (F.col(count_col) / F.col("views")).cast("double")


def province_top_goods(clean: DataFrame, ip_ranges: DataFrame, n: int = 3) -> DataFrame:
    """Per province of the viewer's address, the n most viewed goods and where their views come from.

    Addresses are placed with the bucketed range lookup, a broadcast join
    after its size check, so events are not shuffled to be located; views
    whose address has no location are left out. Views are counted per
    (province, goods, city) with map-side combining, goods are ranked per
    province (ties: smaller goods_id), and only the cities of the chosen
    goods are ranked (ties: city name). city1 and city2 are the two cities
    with the most views of the goods in the province; their shares and
    other_share (the remaining cities) are of the goods' views there.
    """
    views = _pv(clean).select("goods_id", ipv4_number("ip").alias("_ipn")).filter(F.col("_ipn").isNotNull())
    located = range_lookup(views, "_ipn", ip_ranges.select("ip_start", "ip_end", "province", "city"),
                           "ip_start", "ip_end").filter(F.col("province").isNotNull())
    per_city = located.groupBy("province", "goods_id", "city").agg(F.count(F.lit(1)).alias("_v"))
    totals = per_city.groupBy("province", "goods_id").agg(F.sum("_v").alias("views"))
    top = top_n_per_group(totals, ["province"], [F.col("views").desc(), F.col("goods_id")], n)
    chosen = per_city.join(F.broadcast(top.select("province", "goods_id")), ["province", "goods_id"], "left_semi")
    w = Window.partitionBy("province", "goods_id").orderBy(F.col("_v").desc(), F.col("city"))
    lead = (chosen.withColumn("_cr", F.row_number().over(w)).filter(F.col("_cr") <= 2)
            .groupBy("province", "goods_id")
            .agg(*[F.max(F.when(F.col("_cr") == i, F.col(c))).alias(f"{a}{i}")
                   for i in (1, 2) for c, a in (("city", "city"), ("_v", "_v"))]))
    return (top.join(lead, ["province", "goods_id"])
            .select("province", F.col("rank").cast("int"), "goods_id", "views",
                    "city1", _share_of_views("_v1").alias("city1_share"),
                    "city2", _share_of_views("_v2").alias("city2_share"),
                    ((F.col("views") - F.col("_v1") - F.coalesce(F.col("_v2"), F.lit(0))) / F.col("views"))
                    .cast("double").alias("other_share")))


def province_top3_goods(spark: SparkSession, folder: str) -> DataFrame:
    """Three most viewed goods per province of the viewer's address, with their two leading cities."""
    return province_top_goods(clean_rows(spark, folder, "goods_id", "action", "ip"),
                              read_table(spark, folder, "ip_ranges"))


def pv_rank_change(clean: DataFrame) -> DataFrame:
    """Goods ranked by views per date, with their rank of the date before.

    A day's catalogue is too much for one task, so all (date, goods) rows are
    numbered together, by date first; the rank is the distance to the date's
    first number. The numbered rows are checkpointed, so the log is read once.
    """
    per = _pv(clean).groupBy("event_date", "goods_id").agg(F.count(F.lit(1)).alias("pv"))
    placed = global_row_number(per, [F.col("event_date"), F.col("pv").desc(), F.col("goods_id")], "_place")
    days = placed.groupBy("event_date").agg(F.min("_place").alias("_first"))  # a row per calendar day
    ranked = (placed.join(F.broadcast(days), "event_date")
              .select("event_date", "goods_id", "pv", (F.col("_place") - F.col("_first") + 1).cast("int").alias("rank")))
    prev = ranked.select(F.date_add("event_date", 1).alias("event_date"), "goods_id",
                         F.col("rank").alias("prev_rank"))
    return (ranked.join(prev, ["event_date", "goods_id"], "left")
            .withColumn("rank_change", (F.col("prev_rank") - F.col("rank")).cast("int"))
            .select("event_date", "goods_id", "pv", "rank", "prev_rank", "rank_change"))


def goods_pv_rank_change(spark: SparkSession, folder: str) -> DataFrame:
    """Daily view rank of each goods item and its move since the day before."""
    return pv_rank_change(clean_rows(spark, folder, "event_date", "goods_id", "action"))


UV_SKETCH_BITS = 13  # log2 of a full sketch's buckets: a standard error of about 1 %


def approx_goods_uv(clean: DataFrame) -> DataFrame:
    """Estimated distinct viewers per goods item and day.

    Most goods have few viewers a day. Their sketches stay short lists, so that
    memory and shuffle follow the number of viewers, not that of goods and days.
    """
    sketch = F.hll_sketch_agg("user_id", UV_SKETCH_BITS)
    return (_users(_pv(clean)).groupBy("event_date", "goods_id")
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("uv_estimate")))


def approx_uv_by_goods_daily(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct viewers per goods item and day."""
    return approx_goods_uv(clean_rows(spark, folder, "event_date", "goods_id", "user_id", "action"))


HEAVY_SHARE = 0.01
SKETCH_COUNTERS = 199  # every key above N/(k+1) = 0.5 % of rows is a candidate


def heavy_goods(clean: DataFrame, share: float = HEAVY_SHARE, k: int = SKETCH_COUNTERS) -> DataFrame:
    """Goods with at least ``share`` of all page views.

    Pass one keeps a Misra-Gries summary of k counters per partition and
    merges them into at most k candidates (proven size bound, so they are
    broadcast). Pass two counts those candidates exactly, so estimates are
    exact counts and the reported set is exact.
    """
    pv = _pv(clean).select("goods_id")
    cands = F.broadcast(heavy_hitter_candidates(pv, "goods_id", k))
    total = pv.agg(F.count(F.lit(1))).scalar()
    counts = pv.join(cands, "goods_id", "left_semi").groupBy("goods_id").agg(F.count(F.lit(1)).alias("pv_estimate"))
    return (counts.filter(F.col("pv_estimate") >= total * share)
            .select("goods_id", "pv_estimate", (F.col("pv_estimate") / total).alias("share_estimate")))


def heavy_hitter_goods(spark: SparkSession, folder: str) -> DataFrame:
    """Goods drawing at least 1 % of page views, found with a bounded sketch."""
    return heavy_goods(clean_rows(spark, folder, "goods_id", "action"))


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20260302


def stratified_sample(clean: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Each clean row kept independently with probability ``fraction``.

    Keeping every row with the same probability is stratified by action by
    construction: each action's sample size is binomial around fraction * n_a.
    The hash of (seed, log_id) decides, so the same seed gives the same rows.
    """
    return bernoulli_sample(clean, fraction, seed, "log_id").select(
        "log_id", "user_id", "goods_id", "action", "event_ts")


def stratified_behavior_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible one-percent sample of clean events."""
    return stratified_sample(clean_rows(spark, folder, "user_id", "goods_id", "action", "event_ts"))


# --------------------------------------------------------------- sessions

SESSION_GAP_SECONDS = 1800


def app_sessions(clean: DataFrame) -> DataFrame:
    keyed = clean.select(
        F.when(F.col("user_id").isNotNull(), "user").otherwise("device").alias("key_type"),
        F.coalesce(F.col("user_id").cast("string"), F.col("device_id")).alias("session_key"),
        "log_id", "event_ts", "action", "goods_id")
    tagged = assign_sessions(keyed, ["key_type", "session_key"], "event_ts", "log_id", SESSION_GAP_SECONDS)
    return (tagged.groupBy("key_type", "session_key", "session_start")
            .agg(F.max("event_ts").alias("session_end"), F.count(F.lit(1)).alias("events"),
                 F.count(F.when(F.col("action") == "pv", 1)).alias("pv"),
                 F.count_distinct("goods_id").alias("goods"))
            .withColumn("duration_seconds", seconds_between("session_end", "session_start")))


def hot_category_sessions(clean: DataFrame, goods_dim: DataFrame, n_categories: int = 10,
                          n: int = 10) -> DataFrame:
    """For each of the hottest categories, the n sessions with the most views of its goods.

    Sessions are those of ``app_sessions``. Views are counted per session
    and goods item before the goods dimension is joined, so the hot goods
    item arrives as one row per session. Only the goods of the few hot
    categories (a list of ``n_categories`` rows, broadcast) take part in the
    join. Ties go to key_type, session_key, then session_start.
    """
    hot = hot_categories(clean, goods_dim, n_categories).select(F.col("rank").alias("category_rank"), "cat3_id")
    goods = goods_dim.select("goods_id", "cat3_id").join(F.broadcast(hot), "cat3_id")
    keyed = clean.select(
        F.when(F.col("user_id").isNotNull(), "user").otherwise("device").alias("key_type"),
        F.coalesce(F.col("user_id").cast("string"), F.col("device_id")).alias("session_key"),
        "log_id", "event_ts", "action", "goods_id")
    tagged = assign_sessions(keyed, ["key_type", "session_key"], "event_ts", "log_id", SESSION_GAP_SECONDS)
    session = ["key_type", "session_key", "session_start"]
    per_goods = (tagged.filter(F.col("action") == "pv").groupBy(*session, "goods_id")
                 .agg(F.count(F.lit(1)).alias("_pv")))
    per = (per_goods.join(goods, "goods_id").groupBy("category_rank", "cat3_id", *session)
           .agg(F.sum("_pv").alias("pv")))
    order = [F.col("pv").desc(), *[F.col(c) for c in session]]
    ranked = top_n_per_group(per, ["cat3_id"], order, n)
    return ranked.select(F.col("category_rank").cast("int"), "cat3_id", F.col("rank").cast("int"), *session, "pv")


def hot_category_top_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most active sessions in each of the ten hottest level-3 categories."""
    return hot_category_sessions(clean_rows(spark, folder, "user_id", "device_id", "event_ts", "action", "goods_id"),
                                 goods_dim_lookup(spark, folder))


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """App sessions per user (or device for guests) split at 30 idle minutes."""
    return app_sessions(clean_rows(spark, folder, "user_id", "device_id", "event_ts", "action", "goods_id"))


def session_stats(sessions: DataFrame) -> DataFrame:
    return (sessions.groupBy(utc_date("session_start").alias("session_date"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.avg("events").alias("avg_events"),
                 F.avg("duration_seconds").alias("avg_duration_seconds"),
                 F.avg(F.when(F.col("events") == 1, 1.0).otherwise(0.0)).alias("bounce_rate")))


def session_stats_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sessions, average depth and duration, and bounce rate."""
    return session_stats(user_sessions(spark, folder))


# ----------------------------------------------------------------- search

PROPS_SCHEMA = "page string, src string, pos bigint, kw string, qty bigint"


def with_search_parts(df: DataFrame, *keep: str) -> DataFrame:
    """``keep`` plus the props fields that tell a search: the parsed map and the raw kw token.

    ``from_json`` yields null for text that is not a JSON object (truncated
    props included). ``kw`` must be a JSON string, which ``get_json_object``
    cannot tell from a number, so the raw token is checked to start with '"'.
    """
    return df.select(*keep, F.from_json("props", "map<string,string>").alias("_p"),
                     F.get_json_object("props", "$.kw").alias("_kw"),
                     F.regexp_extract("props", r'"kw"\s*:\s*(.)', 1).alias("_kw_first"))


def is_search() -> Column:
    """On rows of :func:`with_search_parts`: props src is 'search' and kw is a JSON string."""
    return (F.col("_p")["src"] == "search") & F.col("_kw").isNotNull() & (F.col("_kw_first") == '"')


def search_rows(clean: DataFrame, *keep: str) -> DataFrame:
    """Search page views with their normalised keyword, plus the ``keep`` columns.

    Searches are selected with built-in expressions first, so the Unicode
    folding of :func:`normalize_keyword` (Python) sees only search rows.
    """
    searches = with_search_parts(_pv(clean).filter(F.col("props").isNotNull()), *keep).filter(is_search())
    return (searches.select(*keep, normalize_keyword(F.col("_p")["kw"]).alias("keyword"))
            .filter(F.col("keyword").isNotNull()))


def search_keywords(clean: DataFrame, n: int = 10) -> DataFrame:
    """Top keywords per day from search page views (see :func:`search_rows`)."""
    words = search_rows(clean, "event_date")
    per = words.groupBy("event_date", "keyword").agg(F.count(F.lit(1)).alias("searches"))
    ranked = top_n_per_group(per, ["event_date"], [F.col("searches").desc(), F.col("keyword")], n)
    return ranked.select("event_date", F.col("rank").cast("int"), "keyword", "searches")


def top_search_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most searched normalised keywords per day."""
    return search_keywords(clean_rows(spark, folder, "event_date", "action", "props"))


def keyword_conversion(clean: DataFrame) -> DataFrame:
    """Per normalised keyword: searches, sessions searching it, and how many of
    those sessions went on to a cart or a purchase.

    Sessions are those of ``app_sessions`` (user, or device for guests; 30
    idle minutes). A session converts for a keyword when it holds a cart (or
    buy) event at or after its first search for the keyword. Both sides are
    reduced in one aggregate over the sessionised events: one row per
    (session, keyword) and one per session for its last cart and last buy
    time. No pairs of events are formed, the sessionisation runs once, and a
    session that searches a lot stays one row per keyword.
    """
    keyed = clean.select(
        F.when(F.col("user_id").isNotNull(), "user").otherwise("device").alias("key_type"),
        F.coalesce(F.col("user_id").cast("string"), F.col("device_id")).alias("session_key"),
        "log_id", "event_ts", "action", "props")
    tagged = assign_sessions(keyed, ["key_type", "session_key"], "event_ts", "log_id", SESSION_GAP_SECONDS)
    session = ["key_type", "session_key", "session_start"]
    a, ts = F.col("action"), F.col("event_ts")
    acts = a.isin("cart", "buy")
    search = (a == "pv") & is_search()
    rows = (with_search_parts(tagged, *session, "event_ts", "action").filter(search | acts)
            .select(*session, "event_ts", "action",
                    F.when(search, normalize_keyword(F.col("_p")["kw"])).alias("keyword"))
            .filter(F.col("keyword").isNotNull() | acts))
    # one pass over the tagged events: searches per (session, keyword), and the
    # session's carts and buys under a null keyword
    per = (rows.groupBy(*session, "keyword")
           .agg(F.count(F.lit(1)).alias("searches"), F.min("event_ts").alias("first_search"),
                F.max(F.when(a == "cart", ts)).alias("_cart"), F.max(F.when(a == "buy", ts)).alias("_buy")))
    # a session has one row per keyword it searched plus one, so this window is small
    w = Window.partitionBy(*session)
    joined = (per.withColumn("last_cart", F.max("_cart").over(w)).withColumn("last_buy", F.max("_buy").over(w))
              .filter(F.col("keyword").isNotNull()))
    carted = F.col("last_cart") >= F.col("first_search")
    bought = F.col("last_buy") >= F.col("first_search")
    return (joined.groupBy("keyword")
            .agg(F.sum("searches").alias("searches"), F.count(F.lit(1)).alias("search_sessions"),
                 F.count(F.when(carted, 1)).alias("cart_sessions"),
                 F.count(F.when(bought, 1)).alias("buy_sessions"))
            .withColumn("buy_rate", F.col("buy_sessions") / F.col("search_sessions")))


def search_keyword_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Searches per keyword and the share of searching sessions that then bought."""
    return keyword_conversion(clean_rows(spark, folder, "log_id", "user_id", "device_id", "event_ts", "action",
                                         "props"))


CONVERSION_WINDOW_DAYS = 7


def channel_acquisition(clean: DataFrame, days: int = CONVERSION_WINDOW_DAYS) -> DataFrame:
    """Per acquisition channel: users first seen through it and those buying within ``days`` days.

    A known user's acquisition channel is the channel of their first clean
    event (by event time, then log id; missing channels as 'unknown'). Every
    buy of a user falls at or after their first event, so "bought within the
    window" is "first buy no later than first event + days": one aggregate
    per user, map-side combined, and no join back to the events.
    """
    a = F.col("action")
    per_user = (clean.filter(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.min(F.struct("event_ts", "log_id", "channel")).alias("_f"),
                     F.min(F.when(a == "buy", F.col("event_ts"))).alias("_buy")))
    window_us = days * MICROS_PER_DAY
    converted = F.unix_micros("_buy") <= F.unix_micros(F.col("_f.event_ts")) + F.lit(window_us)
    return (per_user.groupBy(F.coalesce(F.col("_f.channel"), F.lit("unknown")).alias("channel"))
            .agg(F.count(F.lit(1)).alias("new_users"),
                 F.count(F.when(converted, 1)).alias("buyers_7d"),
                 F.count(F.when(F.col("_buy").isNotNull(), 1)).alias("buyers_ever"))
            .withColumn("conversion_7d", F.col("buyers_7d") / F.col("new_users")))


def channel_new_user_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Users acquired per app channel and the share of them buying within a week of first being seen."""
    return channel_acquisition(clean_rows(spark, folder, "log_id", "user_id", "event_ts", "action", "channel"))


def view_to_buy_minutes(clean: DataFrame, goods_dim: DataFrame) -> DataFrame:
    """Per level-1 category: (user, goods) pairs bought after being viewed, and the exact
    median, 90th percentile and maximum of whole minutes from first view to first buy.

    First view and first buy per (user, goods) come from one aggregate,
    combined map-side; pairs bought without an earlier view are left out.
    The category is joined once per pair, and the percentiles count distinct
    minute values per category rather than sorting pairs.
    """
    a = F.col("action")
    per = (clean.filter(F.col("user_id").isNotNull() & F.col("goods_id").isNotNull() & a.isin("pv", "buy"))
           .groupBy("user_id", "goods_id")
           .agg(F.min(F.when(a == "pv", F.unix_micros("event_ts"))).alias("_view"),
                F.min(F.when(a == "buy", F.unix_micros("event_ts"))).alias("_buy"))
           .filter(F.col("_buy") >= F.col("_view")))
    minutes = F.floor((F.col("_buy") - F.col("_view")) / MICROS_PER_MINUTE).cast("long")
    cats = goods_dim.select("goods_id", "cat1_id").filter(F.col("cat1_id").isNotNull())
    pairs = per.select("goods_id", minutes.alias("minutes")).join(cats, "goods_id")
    out = exact_percentiles(pairs, ["cat1_id"], "minutes", {"p50_minutes": 0.5, "p90_minutes": 0.9},
                            count_col="pairs", max_col="max_minutes")
    return out.select("cat1_id", "pairs", "p50_minutes", "p90_minutes", "max_minutes")


def view_to_buy_latency(spark: SparkSession, folder: str) -> DataFrame:
    """How long shoppers look before buying: minutes from first view to first buy per level-1 category."""
    return view_to_buy_minutes(clean_rows(spark, folder, "user_id", "goods_id", "action", "event_ts"),
                               goods_dim_lookup(spark, folder))


def fav_conversion(clean: DataFrame) -> DataFrame:
    """Per goods item: users who favourited it and how many of them bought it at or after their first favourite.

    First favourite and last buy per (user, goods) come from one aggregate
    combined map-side; the flash-sale item is one row per user, not a group
    holding all its events.
    """
    a = F.col("action")
    per = (clean.filter(F.col("user_id").isNotNull() & F.col("goods_id").isNotNull() & a.isin("fav", "buy"))
           .groupBy("goods_id", "user_id")
           .agg(F.min(F.when(a == "fav", F.col("event_ts"))).alias("_fav"),
                F.max(F.when(a == "buy", F.col("event_ts"))).alias("_buy"))
           .filter(F.col("_fav").isNotNull()))
    return (per.groupBy("goods_id")
            .agg(F.count(F.lit(1)).alias("fav_users"),
                 F.count(F.when(F.col("_buy") >= F.col("_fav"), 1)).alias("bought_after_fav"))
            .withColumn("fav_buy_rate", F.col("bought_after_fav") / F.col("fav_users")))


def goods_fav_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each goods item's favouriting users who went on to buy it."""
    return fav_conversion(clean_rows(spark, folder, "user_id", "goods_id", "action", "event_ts"))


def active_days_histogram(clean: DataFrame) -> DataFrame:
    """How many known users were active on exactly d distinct UTC days, for each d seen.

    Distinct (user, day) first (map-side combined), then days per user, then
    users per day count: three small aggregates, no per-user sort.
    """
    days = clean.filter(F.col("user_id").isNotNull()).select("user_id", "event_date").distinct()
    per_user = days.groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("active_days"))
    return per_user.groupBy("active_days").agg(F.count(F.lit(1)).alias("users"))


def user_active_days_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Users by number of days they used the app, the stickiness profile of the user base."""
    return active_days_histogram(clean_rows(spark, folder, "user_id", "event_date"))


NEW_GOODS_DAYS = 7


def new_goods_week(clean: DataFrame, goods: DataFrame, days: int = NEW_GOODS_DAYS) -> DataFrame:
    """For goods put on the shelf after the log begins: views, visitors (devices) and buyers in
    the ``days`` days from shelving, and whether that span lies wholly inside the log.

    The log's first and last event times are one aggregate row read by the
    driver. Events meet only the new goods (a filtered goods table, whose
    join strategy Spark picks from its size), and are then aggregated per
    goods item.
    """
    start_us, end_us = clean.agg(F.min(F.unix_micros("event_ts")), F.max(F.unix_micros("event_ts"))).first()
    span = days * MICROS_PER_DAY
    shelf = F.unix_micros("on_shelf_ts")
    fresh = goods.filter(shelf >= F.lit(start_us)).select("goods_id", "on_shelf_ts")
    a = F.col("action")
    who = F.when(a == "pv", F.col("device_id").cast("string")).otherwise(F.col("user_id").cast("string"))
    ev = (clean.filter(a.isin("pv", "buy")).select("goods_id", "event_ts", "action", who.alias("who"))
          .join(fresh, "goods_id")
          .filter((F.unix_micros("event_ts") >= shelf) & (F.unix_micros("event_ts") < shelf + F.lit(span))))
    # One struct as the key: the rows then leave the join's partitions, so a hot item is counted by many tasks.
    visitors = ev.groupBy(F.struct("goods_id", "action", "who").alias("k")).agg(F.count(F.lit(1)).alias("n")).select("k.*", "n")
    known = F.col("who").isNotNull()
    per = (visitors.groupBy("goods_id")
           .agg(F.sum(F.when(a == "pv", F.col("n"))).alias("views_7d"),
                F.count(F.when((a == "pv") & known, 1)).alias("visitors_7d"),
                F.count(F.when((a == "buy") & known, 1)).alias("buyers_7d")))
    return (fresh.join(per, "goods_id", "left")
            .select("goods_id", "on_shelf_ts",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("views_7d", "visitors_7d", "buyers_7d")],
                    (shelf + F.lit(span) <= F.lit(end_us)).alias("full_week")))


def new_goods_first_week(spark: SparkSession, folder: str) -> DataFrame:
    """First-week traffic and buyers of goods shelved while the log runs (new arrivals)."""
    return new_goods_week(clean_rows(spark, folder, "goods_id", "event_ts", "action", "device_id", "user_id"),
                          read_table(spark, folder, "goods"))


HESITANT_MIN_VIEWS = 3


def hesitant_viewers(clean: DataFrame, min_views: int = HESITANT_MIN_VIEWS) -> DataFrame:
    """(day, user, goods) where a known user viewed the goods item ``min_views`` or more times
    that UTC day and neither carted nor bought it that day: a retargeting list.

    One aggregate per (day, user, goods), combined map-side; the flash-sale
    item is spread over its many viewers, not held in one group.
    """
    a = F.col("action")
    per = (clean.filter(F.col("user_id").isNotNull() & F.col("goods_id").isNotNull())
           .groupBy("event_date", "user_id", "goods_id")
           .agg(F.count(F.when(a == "pv", 1)).alias("views"),
                F.count(F.when(a.isin("cart", "buy"), 1)).alias("_acted"),
                F.min(F.when(a == "pv", F.col("event_ts"))).alias("first_view"),
                F.max(F.when(a == "pv", F.col("event_ts"))).alias("last_view")))
    return (per.filter((F.col("views") >= min_views) & (F.col("_acted") == 0))
            .select("event_date", "user_id", "goods_id", "views", "first_view", "last_view"))


def hesitant_viewers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Users who kept viewing a goods item on a day without carting or buying it."""
    return hesitant_viewers(clean_rows(spark, folder, "event_date", "user_id", "goods_id", "action", "event_ts"))


# -------------------------------------------------------------- lateness

LATE_AFTER_SECONDS = 600


def late_rows(clean: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    return clean.filter(seconds_between("recv_ts", "event_ts") > late_after)


def late_rows_by_hour(clean: DataFrame) -> DataFrame:
    late = late_rows(clean)
    return (late.groupBy(utc_hour("recv_ts").alias("recv_hour"))
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 F.max(seconds_between("recv_ts", "event_ts")).alias("max_lateness_seconds"),
                 F.min("event_ts").alias("oldest_event_ts")))


def stream_late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly count and age of events that arrived over 10 minutes late."""
    return late_rows_by_hour(clean_rows(spark, folder, "event_ts", "recv_ts"))


# ------------------------------------------------------------- identities

def identity_components(clean: DataFrame) -> DataFrame:
    from emporium.operators.graph import bipartite_components
    edges = _users(clean).select("user_id", "device_id")
    users, devices = bipartite_components(edges, "user_id", "device_id")
    nodes = (users.select(F.lit("user").alias("node_type"), F.col("node").cast("string").alias("node_key"),
                          F.col("label").alias("identity_id"))
             .unionByName(devices.select(F.lit("device").alias("node_type"), F.col("node").alias("node_key"),
                                         F.col("label").alias("identity_id"))))
    sizes = nodes.groupBy("identity_id").agg(
        F.count(F.when(F.col("node_type") == "user", 1)).alias("component_users"),
        F.count(F.when(F.col("node_type") == "device", 1)).alias("component_devices"))
    return nodes.join(sizes, "identity_id").select("node_type", "node_key", "identity_id",
                                                   "component_users", "component_devices")


def id_mapping_components(spark: SparkSession, folder: str) -> DataFrame:
    """Identities: connected components of the user-device graph."""
    return identity_components(clean_rows(spark, folder, "user_id", "device_id"))


# ------------------------------------------------------- cart abandonment

def cart_abandonment(clean: DataFrame) -> DataFrame:
    """Per day: users who carted but bought nothing, and how many goods they left.

    carted_goods counts distinct (user, goods) carted by the abandoning
    users; abandon_rate = abandoning_users / cart_users.
    """
    u = _users(clean).filter(F.col("action").isin("cart", "buy"))
    per_user = (u.groupBy("event_date", "user_id")
                .agg(F.max(F.col("action") == "cart").alias("_cart"), F.max(F.col("action") == "buy").alias("_buy"),
                     F.count_distinct(F.when(F.col("action") == "cart", F.col("goods_id"))).alias("_goods")))
    carts = per_user.filter(F.col("_cart"))
    left = ~F.col("_buy")
    return (carts.groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("cart_users"), F.count(F.when(left, 1)).alias("abandoning_users"),
                 F.coalesce(F.sum(F.when(left, F.col("_goods"))), F.lit(0)).cast("long").alias("carted_goods"))
            .select("event_date", "abandoning_users", "carted_goods", "cart_users",
                    (F.col("abandoning_users") / F.col("cart_users")).alias("abandon_rate")))


def cart_abandonment_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily users who carted goods without buying anything that day."""
    return cart_abandonment(clean_rows(spark, folder, "event_date", "user_id", "action", "goods_id"))


def devices_shared(clean: DataFrame, min_users: int = 2) -> DataFrame:
    """Devices used by at least ``min_users`` accounts: a first screen for shared or farmed devices.

    Per device: accounts (distinct non-null user_id), events (all clean rows
    including guest rows), first and last event time.
    """
    per = (clean.groupBy("device_id")
           .agg(F.count_distinct("user_id").alias("accounts"), F.count(F.lit(1)).alias("events"),
                F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")))
    return per.filter(F.col("accounts") >= min_users)


def shared_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices used by two or more accounts."""
    return devices_shared(clean_rows(spark, folder, "device_id", "user_id", "event_ts"))
