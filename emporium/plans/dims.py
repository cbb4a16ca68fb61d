"""Dimension jobs: goods and category tree, and the user table from its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.time import utc_date, week_monday
from emporium.operators.adjacent import neighbour_in_order
from emporium.operators.dedup import drop_copies, latest_by
from emporium.plans.tables import merge_rows, stored_rows
from emporium.session import new_run_dir, table_root
from emporium.sources.tables import read_table

# Change ids handled per task and user when walking a user's changes in order.
CHANGE_ID_BLOCK = 1 << 16


def _rtrim(c):
    return F.regexp_replace(c, r"\s+$", "")


# ------------------------------------------------------------------ goods

def goods_dimension(goods: DataFrame, category: DataFrame) -> DataFrame:
    """Goods with their level-3, level-2 and level-1 category ids and names.

    The category table is a fixed-size dimension, so Spark broadcasts it on
    its own size estimate; the goods side is never shuffled.
    """
    cat = category.select("category_id", "parent_id", _rtrim(F.col("cat_name")).alias("name"))
    c3 = cat.select(F.col("category_id").alias("cat3_id"), F.col("name").alias("cat3_name"),
                    F.col("parent_id").alias("_p3"))
    c2 = cat.select(F.col("category_id").alias("cat2_id"), F.col("name").alias("cat2_name"),
                    F.col("parent_id").alias("_p2"))
    c1 = cat.select(F.col("category_id").alias("cat1_id"), F.col("name").alias("cat1_name"))
    g = goods.select("goods_id", "goods_name", "brand", "price", "status", "category_id")
    j = (g.join(c3, g["category_id"] == c3["cat3_id"], "left")
         .join(c2, F.col("_p3") == c2["cat2_id"], "left")
         .join(c1, F.col("_p2") == c1["cat1_id"], "left"))
    return j.select("goods_id", "goods_name", "brand", "price", "status", "cat3_id", "cat3_name",
                    "cat2_id", "cat2_name", "cat1_id", "cat1_name")


def goods_dim_build(spark: SparkSession, folder: str) -> DataFrame:
    """Goods dimension with three category levels, written as a table."""
    out = new_run_dir(spark, "goods_dim_build")
    goods_dimension(read_table(spark, folder, "goods"), read_table(spark, folder, "category")) \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def tree_paths(category: DataFrame) -> DataFrame:
    """Root-to-node paths, walking down one level per round until no node is left.

    The loop depth is the tree's depth, whatever it is; each round joins the
    previous level's paths to their children.
    """
    cat = category.select("category_id", "parent_id", _rtrim(F.col("cat_name")).alias("name")).cache()
    level = cat.filter(F.col("parent_id").isNull()).select(
        "category_id", F.lit(1).alias("depth"), F.col("category_id").alias("root_id"),
        F.array("category_id").alias("path_ids"), F.array("name").alias("_names"))
    levels = []
    while True:
        level = level.cache()
        if levels and level.limit(1).count() == 0:
            break
        levels.append(level)
        parent = level.select(F.col("category_id").alias("_pid"), "depth", "root_id", "path_ids", "_names")
        level = cat.join(parent, cat["parent_id"] == parent["_pid"]).select(
            "category_id", (F.col("depth") + 1).alias("depth"), "root_id",
            F.concat("path_ids", F.array("category_id")).alias("path_ids"),
            F.concat("_names", F.array("name")).alias("_names"))
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select("category_id", F.col("depth").cast("int"), "root_id", "path_ids",
                      F.array_join("_names", " > ").alias("path_names"))


def category_tree_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Depth, root and full path of every category."""
    return tree_paths(read_table(spark, folder, "category"))


def rollup_sales(category: DataFrame, goods: DataFrame, paid_lines: DataFrame) -> DataFrame:
    """Paid quantity and amount per category including all descendants.

    Sales are first summed per leaf category (one row per category), then
    each sum is credited to every category on its root path.
    """
    paths = tree_paths(category)
    per_cat = (paid_lines.join(goods.select("goods_id", "category_id"), "goods_id")
               .filter(F.col("category_id").isNotNull())
               .groupBy("category_id")
               .agg(F.sum("sku_num").alias("_q"), F.sum("_amount").alias("_a")))
    credited = (per_cat.join(paths.select("category_id", "path_ids"), "category_id")
                .select(F.explode("path_ids").alias("category_id"), "_q", "_a")
                .groupBy("category_id").agg(F.sum("_q").alias("_q"), F.sum("_a").alias("_a")))
    return (category.select("category_id", "cat_level").join(credited, "category_id", "left")
            .select("category_id", F.col("cat_level").cast("int"),
                    F.coalesce("_q", F.lit(0)).cast("long").alias("quantity"),
                    F.coalesce("_a", F.lit(0)).cast("decimal(32,2)").alias("amount")))


def category_rollup_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Paid sales rolled up to every node of the category tree."""
    from emporium.plans.orders import distinct_order_events, paid_order_lines
    events = distinct_order_events(read_table(spark, folder, "order_events"))
    lines = paid_order_lines(read_table(spark, folder, "order_details"), events)
    return rollup_sales(read_table(spark, folder, "category"), read_table(spark, folder, "goods"), lines)


# ------------------------------------------------------------------ users

IMAGE_COLUMNS = ("user_id", "nick_name", "gender", "birthday", "phone", "email", "user_level", "province")
USER_COLUMNS = IMAGE_COLUMNS + ("updated_ts", "last_change_id")


def latest_user_changes(changes: DataFrame) -> DataFrame:
    """The change with the greatest change_id per user, deletes included.

    Keeping the delete as a tombstone makes merging order-free: an older
    change arriving after a delete can never bring the user back.
    """
    return latest_by(changes, ["user_id"], ["change_id"],
                     ["change_id", "op", *IMAGE_COLUMNS[1:], "change_ts"])


def current_users(latest: DataFrame) -> DataFrame:
    return latest.filter(F.col("op") != "d").select(
        *IMAGE_COLUMNS, F.col("change_ts").alias("updated_ts"), F.col("change_id").alias("last_change_id"))


def merge_user_changes(spark: SparkSession, root: str, changes: DataFrame) -> DataFrame:
    """Merge a batch of changes into the persistent user table; returns current users.

    The table holds the latest change per user (tombstones too), so merging
    is ``latest(stored + batch)``: any split or order of the feed, or
    replaying a batch, ends in the same table.
    """
    return current_users(merge_rows(spark, root, latest_user_changes(changes), latest_user_changes))


def user_dim_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Current user table after applying the whole change feed."""
    return merge_user_changes(spark, table_root(spark, "user_dim_merge"), read_table(spark, folder, "user_cdc"))


def province_gender_mix(users: DataFrame) -> DataFrame:
    """Current users per province and gender, each gender's share of its province, and the mean level.

    Province is trimmed and gender upper-cased and trimmed; missing or
    unrecognised values are reported as 'unknown' so every user is counted.
    The share window runs over one province's at most three gender rows.
    """
    province = F.regexp_replace(F.col("province"), r"^\s+|\s+$", "")
    g = F.upper(F.regexp_replace(F.col("gender"), r"^\s+|\s+$", ""))
    gender = F.when(g.isin("F", "M"), g).otherwise(F.lit("unknown"))
    per = (users.select(F.when(province != "", province).otherwise(F.lit("unknown")).alias("province"),
                        gender.alias("gender"), "user_level")
           .groupBy("province", "gender")
           .agg(F.count(F.lit(1)).alias("users"), F.avg("user_level").alias("avg_level")))
    w = Window.partitionBy("province")
    return per.withColumn("province_share", F.col("users") / F.sum("users").over(w)).select(
        "province", "gender", "users", "province_share", "avg_level")


def users_by_province_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Where the shop's current users live, split by gender, from the merged change feed."""
    return province_gender_mix(current_user_rows(read_table(spark, folder, "user_cdc")))


def change_volume(cdc: DataFrame) -> DataFrame:
    """Per UTC change date and operation: distinct changes and users changed.

    Redelivered copies repeat the whole row and are counted once, so the
    figures describe the source table's activity, not the delivery.
    """
    ch = drop_copies(cdc.select("change_id", "op", "user_id", "change_ts"))
    return (ch.groupBy(utc_date("change_ts").alias("change_date"), "op")
            .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("user_id").alias("users")))


def cdc_change_volume_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily inserts, updates, deletes and snapshot rows of the user change feed."""
    return change_volume(read_table(spark, folder, "user_cdc"))


def level_mix(users: DataFrame) -> DataFrame:
    """Current users per user level (null kept as its own row), with each level's share of all users.

    The share divides by a total taken over the per-level rows, a handful.
    """
    per = users.groupBy("user_level").agg(F.count(F.lit(1)).alias("users"))
    return per.withColumn("share", F.col("users") / F.sum("users").over(Window.partitionBy()))


def user_level_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How the current user base spreads over membership levels, from the merged change feed."""
    return level_mix(current_user_rows(read_table(spark, folder, "user_cdc")))


def current_user_rows(cdc: DataFrame) -> DataFrame:
    return current_users(latest_user_changes(cdc))


CHANGE_COLUMNS = ("change_id", "op", *IMAGE_COLUMNS, "change_ts")
HISTORY_COLUMNS = ("user_id", "change_id", *IMAGE_COLUMNS[1:], "valid_from", "valid_to", "is_current")


def history_rows(changes: DataFrame) -> DataFrame:
    """Zipper rows: every change with its validity interval and its ``op``.

    ``changes`` may hold copies. Each change's valid_to is the change_ts of
    the user's next change by change_id, found per user and block of change
    ids, so a user with a huge share of the feed is spread over many tasks.
    Deletes are kept: they end the interval before them, and a late change
    needs to find them. They are never current.
    """
    nxt = neighbour_in_order(drop_copies(changes), ["user_id"], F.col("change_id"), "change_id", ["change_ts"],
                             CHANGE_ID_BLOCK, prefix="next_", following=True)
    current = F.col("next_change_ts").isNull() & (F.col("op") != "d")
    return nxt.select("user_id", "change_id", *IMAGE_COLUMNS[1:], F.col("change_ts").alias("valid_from"),
                      F.col("next_change_ts").alias("valid_to"), current.alias("is_current"), "op")


def newest_history(rows: DataFrame) -> DataFrame:
    """The history of each user as the last merge that touched the user wrote it."""
    newest = rows.groupBy(F.col("user_id").alias("_user")).agg(F.max("version").alias("_newest"))
    current = F.col("user_id").eqNullSafe(F.col("_user")) & (F.col("version") == F.col("_newest"))
    return rows.join(newest, current, "left_semi").select(*HISTORY_COLUMNS, "op")


def extend_user_history(spark: SparkSession, root: str, changes: DataFrame) -> DataFrame:
    """Add a batch of changes (for example one day) to the stored history; returns all versions of all users.

    Only users in the batch are computed and written, from their stored and
    new changes, so a late change splits the interval it falls into exactly
    as a full rebuild would.
    """
    batch = changes.select(*CHANGE_COLUMNS)
    stored = stored_rows(spark, root)[1]
    if stored is not None:
        users = batch.select(F.col("user_id").alias("_touched")).distinct()
        touched = stored.join(users, F.col("user_id").eqNullSafe(F.col("_touched")), "left_semi")
        batch = batch.unionByName(newest_history(touched).withColumnRenamed("valid_from", "change_ts")
                                  .select(*CHANGE_COLUMNS))
    history = merge_rows(spark, root, history_rows(batch), newest_history)
    return history.filter(F.col("op") != "d").select(*HISTORY_COLUMNS)


def user_scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """User history (zipper) table built from the change feed."""
    return extend_user_history(spark, table_root(spark, "user_scd2_history"), read_table(spark, folder, "user_cdc"))


def level_changes(cdc: DataFrame) -> DataFrame:
    ch = neighbour_in_order(drop_copies(cdc), ["user_id"], F.col("change_id"), "change_id", ["user_level"],
                            CHANGE_ID_BLOCK)
    ups = (ch.withColumnRenamed("prev_user_level", "_prev").filter(F.col("op") == "u")
           .withColumn("change_date", utc_date("change_ts")))
    return (ups.groupBy("change_date")
            .agg(F.count(F.lit(1)).alias("updates"),
                 F.count(F.when(F.col("user_level") > F.col("_prev"), 1)).alias("upgrades"),
                 F.count(F.when(F.col("user_level") < F.col("_prev"), 1)).alias("downgrades")))


def user_level_changes_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily profile updates that raised or lowered the membership level."""
    return level_changes(read_table(spark, folder, "user_cdc"))


def registrations(cdc: DataFrame) -> DataFrame:
    ch = drop_copies(cdc).filter(F.col("op").isin("c", "d"))
    return (ch.groupBy(utc_date("change_ts").alias("change_date"))
            .agg(F.count_distinct(F.when(F.col("op") == "c", F.col("user_id"))).alias("registered"),
                 F.count_distinct(F.when(F.col("op") == "d", F.col("user_id"))).alias("deleted")))


def registrations_daily(spark: SparkSession, folder: str) -> DataFrame:
    """New and deleted accounts per day."""
    return registrations(read_table(spark, folder, "user_cdc"))


_EMAIL = r"^[^@\s]+@[^@\s]*\.[^@\s]*$"


def _quality_flags(users: DataFrame) -> DataFrame:
    trimmed = F.regexp_replace(F.col("email"), r"^\s+|\s+$", "")
    email_ok = F.col("email").isNotNull() & F.coalesce(trimmed.rlike(_EMAIL), F.lit(False))
    return users.select(
        "user_id",
        (~F.coalesce(F.col("phone").rlike(r"^[0-9]{11}\z"), F.lit(False))).alias("bad_phone"),
        (~email_ok).alias("bad_email"),
        (email_ok & (F.col("email") != F.lower(trimmed))).alias("email_not_clean"),
        (~F.coalesce(F.col("gender").isin("F", "M"), F.lit(False))).alias("bad_gender"),
        F.col("birthday").isNull().alias("no_birthday"))


QUALITY_CHECKS = ("bad_phone", "bad_email", "email_not_clean", "bad_gender", "no_birthday")


def quality_report(users: DataFrame) -> DataFrame:
    flags = _quality_flags(users)
    return flags.agg(F.count(F.lit(1)).alias("users"),
                     *[F.count(F.when(F.col(c), 1)).alias(c) for c in QUALITY_CHECKS])


def quality_failures(users: DataFrame) -> DataFrame:
    """(check, user_id) for every failed check."""
    flags = _quality_flags(users)
    stacked = flags.select("user_id", F.explode(F.array(*[
        F.when(F.col(c), F.lit(c)) for c in QUALITY_CHECKS])).alias("check"))
    return stacked.filter(F.col("check").isNotNull()).select("check", "user_id")


def cdc_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of malformed fields in the current user table, with failing ids aside."""
    users = current_user_rows(read_table(spark, folder, "user_cdc"))
    out = new_run_dir(spark, "cdc_quality_report")
    quality_failures(users).write.mode("overwrite").partitionBy("check").parquet(f"{out}/failures")
    quality_report(users).write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


PROFILE_DATE = "2026-04-27"


def profile_tags(users: DataFrame, clean: DataFrame, goods_dim: DataFrame, spend: DataFrame,
                 as_of: str = PROFILE_DATE) -> DataFrame:
    ref = F.to_date(F.lit(as_of))
    b = F.col("birthday")
    before_birthday = ((F.month(ref) < F.month(b))
                       | ((F.month(ref) == F.month(b)) & (F.dayofmonth(ref) < F.dayofmonth(b))))
    age = (F.year(ref) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")
    g = F.upper(F.regexp_replace(F.col("gender"), r"^\s+|\s+$", ""))
    views = (clean.filter((F.col("action") == "pv") & F.col("user_id").isNotNull())
             .join(goods_dim.select("goods_id", "cat1_id").filter(F.col("cat1_id").isNotNull()), "goods_id")
             .groupBy("user_id", "cat1_id").agg(F.count(F.lit(1)).alias("_n")))
    fav = (views.groupBy("user_id").agg(F.max(F.struct("_n", (-F.col("cat1_id")).alias("_neg"))).alias("_b"))
           .select("user_id", (-F.col("_b._neg")).alias("fav_cat1_id")))
    return (users.join(fav, "user_id", "left").join(spend.select("user_id", "monetary"), "user_id", "left")
            .select("user_id", F.when(g.isin("F", "M"), g).otherwise("U").alias("gender"),
                    F.when(b.isNotNull(), age).alias("age"), "user_level", "province", "fav_cat1_id",
                    F.coalesce("monetary", F.lit(0)).cast("decimal(22,2)").alias("paid_amount")))


def user_profile_tags(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per current user."""
    from emporium.plans.behavior import clean_rows, goods_dim_lookup
    from emporium.plans.orders import distinct_order_events, rfm
    users = current_user_rows(read_table(spark, folder, "user_cdc"))
    spend = rfm(distinct_order_events(read_table(spark, folder, "order_events")))
    clean = clean_rows(spark, folder, "user_id", "goods_id", "action")
    return profile_tags(users, clean, goods_dim_lookup(spark, folder), spend)


def cohort_spend(cdc: DataFrame, events: DataFrame) -> DataFrame:
    """Per registration-week cohort and week since registration: cohort size, paying users,
    paid amount and the cohort's cumulative paid amount per registered user.

    A user's registration is their first insert in the change feed; weeks
    are ISO weeks (Monday start, UTC) and week 0 is the registration week.
    Pay events before the registration week are left out. The running total
    runs over a cohort's few weekly rows.
    """
    regs = (drop_copies(cdc).filter(F.col("op") == "c")
            .groupBy("user_id").agg(F.min(F.struct("change_id", "change_ts")).alias("_c"))
            .select("user_id", week_monday(utc_date(F.col("_c.change_ts"))).alias("cohort_week")))
    sizes = regs.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    pays = (events.filter(F.col("event_type") == "pay")
            .select("user_id", week_monday(utc_date("event_ts")).alias("_pw"), "amount")
            .join(regs, "user_id")
            .withColumn("week_offset", (F.date_diff("_pw", "cohort_week") / 7).cast("int"))
            .filter(F.col("week_offset") >= 0))
    per = (pays.groupBy("cohort_week", "week_offset")
           .agg(F.count_distinct("user_id").alias("paying_users"),
                F.sum("amount").cast("decimal(22,2)").alias("paid_amount"))
           .join(sizes, "cohort_week"))
    w = Window.partitionBy("cohort_week").orderBy("week_offset").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = F.sum("paid_amount").over(w).cast("double") / F.col("cohort_users")
    return per.select("cohort_week", "week_offset", "cohort_users", "paying_users", "paid_amount",
                      cumulative.alias("cumulative_per_user"))


def cohort_weekly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend of each weekly sign-up cohort by weeks since registration (cohort lifetime value)."""
    from emporium.plans.orders import order_events
    return cohort_spend(read_table(spark, folder, "user_cdc"), order_events(spark, folder))


def first_purchase(cdc: DataFrame, events: DataFrame) -> DataFrame:
    regs = (drop_copies(cdc).filter(F.col("op") == "c")
            .groupBy("user_id").agg(F.min(F.struct("change_id", "change_ts")).alias("_c"))
            .select("user_id", F.col("_c.change_ts").alias("registered_ts")))
    pays = (events.filter(F.col("event_type") == "pay").groupBy("user_id")
            .agg(F.min("event_ts").alias("first_pay_ts")))
    return (regs.join(pays, "user_id", "left")
            .withColumn("days_to_first_pay",
                        F.datediff(utc_date("first_pay_ts"), utc_date("registered_ts")).cast("int")))


def new_user_first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Registration time, first payment time and days between for new users."""
    from emporium.plans.orders import distinct_order_events
    return first_purchase(read_table(spark, folder, "user_cdc"),
                          distinct_order_events(read_table(spark, folder, "order_events")))
