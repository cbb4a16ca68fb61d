"""Order jobs: event ingestion, order state, wide facts and sales reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, seconds_between, utc_date, week_monday
from emporium.operators.adjacent import neighbour_in_order
from emporium.operators.dedup import drop_copies
from emporium.operators.pairs import mirrored, pair_counts
from emporium.operators.percentiles import bracketed_percentiles
from emporium.operators.ranking import top_n, top_n_per_group
from emporium.plans.tables import merge_rows, write_by_date
from emporium.session import new_run_dir, table_root
from emporium.sources.tables import read_table

EVENT_TYPES = ("create", "pay", "cancel", "ship", "receive", "refund")
EVENT_COLUMNS = ("event_id", "order_id", "user_id", "event_type", "amount", "tx_no", "pay_channel",
                 "province", "event_ts")


def distinct_order_events(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per event_id (redelivered copies are identical), with ``columns`` only if given."""
    return drop_copies(raw.select("event_id", *columns) if columns else raw)


def order_events(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    return distinct_order_events(read_table(spark, folder, "order_events"), columns)


# -------------------------------------------------------------- ingestion

def _event_reason() -> Column:
    t = F.col("event_type")
    needs_amount = t.isin("create", "pay", "refund")
    return (F.when(t.isNull() | ~t.isin(*EVENT_TYPES), F.lit("unknown_type"))
            .when(needs_amount & (F.col("amount").isNull() | (F.col("amount") < 0)), F.lit("bad_amount"))
            .when((t == "pay") & F.col("tx_no").isNull(), F.lit("missing_tx_no")))


def _typed(raw: DataFrame) -> DataFrame:
    return drop_copies(raw).withColumn(
        "event_type", F.lower(F.regexp_replace("event_type", r"^\s+|\s+$", ""))).withColumn("_reason", _event_reason())


def valid_order_events(raw: DataFrame) -> DataFrame:
    return (_typed(raw).filter(F.col("_reason").isNull())
            .select(*EVENT_COLUMNS, utc_date("event_ts").alias("event_date")))


def order_event_quarantine(raw: DataFrame) -> DataFrame:
    return _typed(raw).filter(F.col("_reason").isNotNull()).select(*EVENT_COLUMNS, F.col("_reason").alias("reason"))


def ingest_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated, validated order events written by event date.

    The table is rebuilt from all input, so arrival order, repeats and reruns
    after a stop cannot change it.
    """
    raw = read_table(spark, folder, "order_events")
    out = new_run_dir(spark, "ingest_order_events")
    write_by_date(valid_order_events(raw), f"{out}/events", "event_date")
    order_event_quarantine(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/events").select(*EVENT_COLUMNS, "event_date")


# ------------------------------------------------------------ order facts

def order_facts(events: DataFrame) -> DataFrame:
    """Per order: user, first create (ts, amount, province) and first pay (ts, amount, channel).

    Earliest-by-(event_ts, event_id) picks are min over structs, which Spark
    aggregates map-side.
    """
    t = F.col("event_type")
    create = F.min(F.when(t == "create", F.struct("event_ts", "event_id", "amount", "province")))
    pay = F.min(F.when(t == "pay", F.struct("event_ts", "event_id", "amount", "pay_channel")))
    return (events.groupBy("order_id")
            .agg(F.max("user_id").alias("user_id"), create.alias("_c"), pay.alias("_p"),
                 F.max(t == "refund").alias("refunded"))
            .select("order_id", "user_id",
                    F.col("_c.event_ts").alias("create_ts"), F.col("_c.amount").alias("create_amount"),
                    F.col("_c.province").alias("create_province"),
                    F.col("_p.event_ts").alias("pay_ts"), F.col("_p.amount").alias("pay_amount"),
                    F.col("_p.pay_channel").alias("pay_channel"), "refunded"))


def order_cancellations(events: DataFrame) -> DataFrame:
    """Per UTC creation date: orders created, cancelled, cancelled before any payment, and paid.

    Orders whose create event lies before the data (no create row) have no
    creation date and are left out. One map-side-combined aggregate per order,
    then one per day.
    """
    t = F.col("event_type")
    per_order = (events.groupBy("order_id")
                 .agg(F.min(F.when(t == "create", F.col("event_ts"))).alias("create_ts"),
                      F.min(F.when(t == "pay", F.col("event_ts"))).alias("pay_ts"),
                      F.min(F.when(t == "cancel", F.col("event_ts"))).alias("cancel_ts"))
                 .filter(F.col("create_ts").isNotNull()))
    cancelled = F.col("cancel_ts").isNotNull()
    unpaid_cancel = cancelled & (F.col("pay_ts").isNull() | (F.col("pay_ts") > F.col("cancel_ts")))
    return (per_order.groupBy(utc_date("create_ts").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(cancelled, 1)).alias("cancelled_orders"),
                 F.count(F.when(unpaid_cancel, 1)).alias("cancelled_unpaid"),
                 F.count(F.when(F.col("pay_ts").isNotNull(), 1)).alias("paid_orders"))
            .withColumn("cancel_rate", F.col("cancelled_orders") / F.col("orders")))


def order_cancel_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily orders created, cancelled (before payment or after) and paid, with the cancellation rate."""
    return order_cancellations(order_events(spark, folder))


def order_time_pattern(events: DataFrame) -> DataFrame:
    """Orders and their amount per UTC weekday (ISO, 1 = Monday) and hour of day.

    An order counts once, at its first create event; orders created before
    the data begins have no create row and are left out. Weekday and hour
    come from epoch microseconds (1970-01-01 was a Thursday, ISO day 4).
    """
    create = F.min(F.struct("event_ts", "event_id", "amount"))
    first = (events.filter(F.col("event_type") == "create").groupBy("order_id").agg(create.alias("_c"))
             .select(F.col("_c.event_ts").alias("ts"), F.col("_c.amount").alias("amount")))
    us = F.unix_micros("ts")
    day = F.floor(us / MICROS_PER_DAY)
    weekday = (F.pmod(day + 3, F.lit(7)) + 1).cast("int")
    hour = F.pmod(F.floor(us / MICROS_PER_HOUR), F.lit(24)).cast("int")
    return (first.groupBy(weekday.alias("weekday"), hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(22,2)").alias("order_amount")))


def order_hour_weekday_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """When customers order: order count and amount per weekday and hour of day (UTC)."""
    return order_time_pattern(order_events(spark, folder))


def refunds_by_day(events: DataFrame) -> DataFrame:
    """Per UTC refund date: refund events, orders refunded and the amount refunded."""
    refunds = events.filter(F.col("event_type") == "refund")
    return (refunds.groupBy(utc_date("event_ts").alias("refund_date"))
            .agg(F.count(F.lit(1)).alias("refunds"), F.count_distinct("order_id").alias("refunded_orders"),
                 F.sum("amount").cast("decimal(22,2)").alias("refund_amount")))


def refund_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily refunds: events, distinct orders and amount, over the deduplicated order events."""
    return refunds_by_day(order_events(spark, folder, ("order_id", "event_type", "amount", "event_ts")))


def line_amount() -> Column:
    """sku_num * sale_price - coupon; null when the price is unknown."""
    return (F.col("sku_num") * F.col("sale_price") - F.coalesce(F.col("coupon_reduce"), F.lit(0)))


def paid_order_lines(details: DataFrame, events: DataFrame) -> DataFrame:
    """Lines of orders that have a pay event, with their line amount as ``_amount``."""
    paid = events.filter(F.col("event_type") == "pay").select("order_id").distinct()
    return details.join(paid, "order_id", "left_semi").withColumn("_amount", line_amount())


# ------------------------------------------------------------- wide table

WIDE_COLUMNS = ("detail_id", "order_id", "user_id", "goods_id", "sku_num", "sale_price", "coupon_reduce",
                "line_amount", "create_ts", "order_date", "province", "pay_ts", "brand", "cat1_id")


def order_wide(details: DataFrame, events: DataFrame, goods_dim: DataFrame) -> DataFrame:
    facts = order_facts(events).select("order_id", "user_id", F.col("create_province").alias("province"), "pay_ts")
    goods = goods_dim.select("goods_id", "brand", "cat1_id")
    return (details.join(facts, "order_id", "left").join(goods, "goods_id", "left")
            .withColumn("line_amount", line_amount().cast("decimal(22,2)"))
            .withColumn("order_date", utc_date("create_ts"))
            .select(*WIDE_COLUMNS))


def wide_rows(spark: SparkSession, folder: str) -> DataFrame:
    from emporium.plans.behavior import goods_dim_lookup
    return order_wide(read_table(spark, folder, "order_details"), order_events(spark, folder),
                      goods_dim_lookup(spark, folder))


def order_wide_build(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line wide fact table, written by order date."""
    out = new_run_dir(spark, "order_wide_build")
    write_by_date(wide_rows(spark, folder), out, "order_date")
    return spark.read.parquet(out).select(*WIDE_COLUMNS)


def amount_audit(details: DataFrame, events: DataFrame) -> DataFrame:
    """Orders whose lines, total and payment disagree, or that lack lines or events."""
    cost = F.col("sku_num") * F.col("sale_price") - F.coalesce("coupon_reduce", F.lit(0))
    unpriced = F.max(F.col("sale_price").isNull())
    lines = details.groupBy("order_id").agg(
        F.when(~unpriced, F.sum(cost)).cast("decimal(32,2)").alias("line_total"), F.lit(True).alias("_lines"))
    t = F.col("event_type")
    first = {k: F.min(F.when(t == k, F.struct("event_ts", "event_id", "amount")))["amount"] for k in ("create", "pay")}
    totals = events.groupBy("order_id").agg(first["create"].alias("order_amount"), first["pay"].alias("paid_amount"),
                                            F.lit(True).alias("_events"))
    both = lines.join(totals, "order_id", "full_outer").select(
        "order_id", F.col("_lines").isNotNull().alias("has_lines"), F.col("_events").isNotNull().alias("has_events"),
        "line_total", "order_amount", "paid_amount", (F.col("line_total") == F.col("order_amount")).alias("lines_match"),
        (F.col("paid_amount") == F.col("order_amount")).alias("paid_match"))
    return both.filter("NOT has_lines OR NOT has_events OR NOT lines_match OR NOT paid_match")


def order_amount_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Orders to look into before sales figures are reported."""
    return amount_audit(read_table(spark, folder, "order_details"),
                        order_events(spark, folder, ("order_id", "event_type", "amount", "event_ts")))


# ------------------------------------------------------------ order state

STATE_COLUMNS = ("order_id", "user_id", "status", "status_ts", "create_ts", "pay_ts", "cancel_ts", "ship_ts",
                 "receive_ts", "refund_ts", "paid_amount")


def _state_partials(events: DataFrame) -> DataFrame:
    """Events as mergeable per-order partial states (one row per event)."""
    t = F.col("event_type")
    cols = [F.col("order_id"), F.col("user_id"),
            F.struct("event_ts", "event_id", "event_type").alias("_last")]
    for typ in ("create", "pay", "cancel", "ship", "receive", "refund"):
        cols.append(F.when(t == typ, F.col("event_ts")).alias(f"{typ}_ts"))
    cols.append(F.when(t == "pay", F.struct("event_ts", "event_id", "amount")).alias("_pay"))
    return events.select(*cols)


def _merge_partials(parts: DataFrame) -> DataFrame:
    aggs = [F.max("user_id").alias("user_id"), F.max("_last").alias("_last"), F.min("_pay").alias("_pay")]
    aggs += [F.min(f"{t}_ts").alias(f"{t}_ts") for t in ("create", "pay", "cancel", "ship", "receive", "refund")]
    return parts.groupBy("order_id").agg(*aggs)


def order_state_view(state: DataFrame) -> DataFrame:
    return state.select("order_id", "user_id", F.col("_last.event_type").alias("status"),
                        F.col("_last.event_ts").alias("status_ts"), "create_ts", "pay_ts", "cancel_ts",
                        "ship_ts", "receive_ts", "refund_ts",
                        F.col("_pay.amount").cast("decimal(12,2)").alias("paid_amount"))


def merge_order_events(spark: SparkSession, root: str, events: DataFrame) -> DataFrame:
    """Merge a batch of events into the persistent order-state table.

    Every field is a min or max over events, so ``merge(state, batch)``
    equals a single run over all events whatever the batches, their order or
    repeats. The stored rows keep the tie-break fields (event ids).
    """
    return order_state_view(merge_rows(spark, root, _merge_partials(_state_partials(events)), _merge_partials))


def order_status(events: DataFrame) -> DataFrame:
    return order_state_view(_merge_partials(_state_partials(events)))


def order_status_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current state per order merged into a persistent table."""
    return merge_order_events(spark, table_root(spark, "order_status_upsert"), read_table(spark, folder, "order_events"))


# -------------------------------------------------------------- reports

def daily_gmv_by_province(events: DataFrame) -> DataFrame:
    f = order_facts(events).filter(F.col("create_ts").isNotNull())
    return (f.groupBy(utc_date("create_ts").alias("order_date"),
                      F.coalesce("create_province", F.lit("unknown")).alias("province"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("create_amount").cast("decimal(22,2)").alias("order_amount"),
                 F.count("pay_ts").alias("paid_orders"),
                 F.sum("pay_amount").cast("decimal(22,2)").alias("paid_amount")))


def gmv_daily_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Orders placed and paid per day and delivery province, with amounts."""
    return daily_gmv_by_province(order_events(spark, folder))


def category_gmv(wide: DataFrame) -> DataFrame:
    return (wide.filter(F.col("pay_ts").isNotNull()).groupBy("order_date", "cat1_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("sku_num").cast("long").alias("quantity"),
                 F.sum("line_amount").cast("decimal(32,2)").alias("amount"),
                 F.count_distinct("user_id").alias("buyers")))


def gmv_by_category_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Paid lines, quantity, amount and buyers per order date and level-1 category."""
    return category_gmv(wide_rows(spark, folder))


def channel_share(events: DataFrame) -> DataFrame:
    pays = events.filter(F.col("event_type") == "pay")
    per = (pays.groupBy(F.coalesce("pay_channel", F.lit("unknown")).alias("pay_channel"))
           .agg(F.count(F.lit(1)).alias("pays"), F.sum("amount").cast("decimal(22,2)").alias("amount")))
    total = pays.agg(F.sum("amount")).scalar()
    return per.withColumn("share", (F.col("amount") / total).cast("double"))


def channel_daily(events: DataFrame) -> DataFrame:
    """Per UTC pay date and payment channel: pay events, paying users, amount and the channel's share of the day.

    The day's total is a window over that day's few channel rows.
    """
    pays = events.filter(F.col("event_type") == "pay")
    per = (pays.groupBy(utc_date("event_ts").alias("pay_date"),
                        F.coalesce("pay_channel", F.lit("unknown")).alias("pay_channel"))
           .agg(F.count(F.lit(1)).alias("pays"), F.count_distinct("user_id").alias("users"),
                F.sum("amount").cast("decimal(22,2)").alias("amount")))
    day_total = F.sum("amount").over(Window.partitionBy("pay_date"))
    return per.withColumn("day_share", (F.col("amount").cast("double") / day_total.cast("double")))


def payment_channel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily payments per channel with each channel's share of the day's paid amount."""
    return channel_daily(order_events(spark, folder, ("user_id", "event_type", "amount", "pay_channel", "event_ts")))


def payment_channel_share(spark: SparkSession, folder: str) -> DataFrame:
    """Pay events, amount and amount share per payment channel."""
    return channel_share(order_events(spark, folder, ("event_type", "amount", "pay_channel")))


STAGES = (("create_to_pay", "create", "pay"), ("pay_to_ship", "pay", "ship"), ("ship_to_receive", "ship", "receive"))


def stage_durations(events: DataFrame) -> DataFrame:
    t = F.col("event_type")
    firsts = events.groupBy("order_id").agg(
        *[F.min(F.when(t == typ, F.col("event_ts"))).alias(typ) for typ in ("create", "pay", "ship", "receive")])
    stacked = firsts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("stage"), seconds_between(b, a).alias("seconds"))
        for name, a, b in STAGES])).alias("_s")).select("_s.stage", "_s.seconds")
    # Few groups with nearly one distinct duration per order: bracket, then sort only inside the bracket.
    return bracketed_percentiles(stacked.filter(F.col("seconds").isNotNull()), ["stage"], "seconds",
                                 {"median_seconds": 0.5, "p90_seconds": 0.9}, count_col="orders") \
        .select("stage", "orders", "median_seconds", "p90_seconds")


def order_stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Median and p90 time from create to pay, pay to ship and ship to receive."""
    return stage_durations(order_events(spark, folder, ("order_id", "event_type", "event_ts")))


def goods_refund_rate(details: DataFrame, events: DataFrame) -> DataFrame:
    f = order_facts(events).filter(F.col("pay_ts").isNotNull()).select("order_id", "refunded")
    pairs = details.select("goods_id", "order_id").distinct().join(f, "order_id")
    return (pairs.groupBy("goods_id")
            .agg(F.count(F.lit(1)).alias("paid_orders"), F.count(F.when(F.col("refunded"), 1)).alias("refunded_orders"))
            .withColumn("rate", F.col("refunded_orders") / F.col("paid_orders")))


def refund_rate_by_goods(spark: SparkSession, folder: str) -> DataFrame:
    """Paid and refunded orders per goods item."""
    return goods_refund_rate(read_table(spark, folder, "order_details"), order_events(spark, folder))


def brand_repurchase(details: DataFrame, events: DataFrame, goods: DataFrame) -> DataFrame:
    f = order_facts(events).filter(F.col("pay_ts").isNotNull()).select("order_id", "user_id")
    brands = (goods.select("goods_id", F.lower(F.regexp_replace("brand", r"^\s+|\s+$", "")).alias("brand"))
              .filter(F.col("brand").isNotNull() & (F.col("brand") != "")))
    per_user = (details.select("order_id", "goods_id").join(f, "order_id").join(brands, "goods_id")
                .groupBy("brand", "user_id").agg(F.count_distinct("order_id").alias("_orders")))
    return (per_user.groupBy("brand")
            .agg(F.count(F.lit(1)).alias("buyers"), F.count(F.when(F.col("_orders") >= 2, 1)).alias("repurchasers"))
            .withColumn("rate", F.col("repurchasers") / F.col("buyers")))


def brand_repurchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each brand's buyers who bought it in two or more orders."""
    return brand_repurchase(read_table(spark, folder, "order_details"), order_events(spark, folder),
                            read_table(spark, folder, "goods"))


def brand_sales(details: DataFrame, events: DataFrame, goods: DataFrame, n: int = 10) -> DataFrame:
    """The n brands with the highest paid amount, with quantity, paid orders and buyers.

    Brands are trimmed and lower-cased (the catalogue spells one brand in
    several ways); goods without a brand are left out. Lines are first
    combined per (order, goods item), so the flash-sale item meets the
    brand lookup as one row per order; AQE splits its hot join partition.
    Ties go to the brand name.
    """
    paid = order_facts(events).filter(F.col("pay_ts").isNotNull()).select("order_id", "user_id")
    brands = (goods.select("goods_id", F.lower(F.regexp_replace("brand", r"^\s+|\s+$", "")).alias("brand"))
              .filter(F.col("brand").isNotNull() & (F.col("brand") != "")))
    per_line = (details.join(paid, "order_id")
                .groupBy("order_id", "user_id", "goods_id")
                .agg(F.sum(line_amount()).alias("_amount"), F.sum("sku_num").alias("_qty")))
    per_brand = (per_line.join(brands, "goods_id").groupBy("brand")
                 .agg(F.sum("_amount").cast("decimal(22,2)").alias("paid_amount"),
                      F.sum("_qty").cast("long").alias("quantity"),
                      F.count_distinct("order_id").alias("orders"),
                      F.count_distinct("user_id").alias("buyers")))
    ranked = top_n(per_brand, [F.col("paid_amount").desc(), F.col("brand")], n)
    return ranked.select(F.col("rank").cast("int"), "brand", "paid_amount", "quantity", "orders", "buyers")


def brand_sales_top10(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best-selling brands by paid amount over the whole period."""
    return brand_sales(read_table(spark, folder, "order_details"), order_events(spark, folder),
                       read_table(spark, folder, "goods"))


# Lower bounds of the list-price bands (yuan); the last band is open-ended.
PRICE_BAND_BOUNDS = (0, 50, 100, 200, 500, 1000)


def price_band(price) -> Column:
    """Band label of a list price: '0-50', '50-100', ..., '1000+'; 'unknown' when null."""
    p = F.col(price) if isinstance(price, str) else price
    bounds = PRICE_BAND_BOUNDS
    label = F.lit(f"{bounds[-1]}+")
    for lo, hi in reversed(list(zip(bounds, bounds[1:]))):
        label = F.when(p < hi, F.lit(f"{lo}-{hi}")).otherwise(label)
    return F.when(p.isNull(), F.lit("unknown")).otherwise(label)


def price_band_sales(details: DataFrame, events: DataFrame, goods: DataFrame) -> DataFrame:
    """Per list-price band of the goods: goods sold, paid quantity, paid amount and paid orders.

    Lines of paid orders are combined per (goods, order) first, so the
    flash-sale item meets the goods table as one row per order.
    """
    paid = order_facts(events).filter(F.col("pay_ts").isNotNull()).select("order_id")
    per = (details.join(paid, "order_id").groupBy("goods_id", "order_id")
           .agg(F.sum("sku_num").alias("_qty"), F.sum(line_amount()).alias("_amount")))
    banded = per.join(goods.select("goods_id", price_band("price").alias("price_band")), "goods_id", "left")
    return (banded.groupBy(F.coalesce("price_band", F.lit("unknown")).alias("price_band"))
            .agg(F.count_distinct("goods_id").alias("goods"), F.sum("_qty").cast("long").alias("quantity"),
                 F.sum("_amount").cast("decimal(22,2)").alias("paid_amount"),
                 F.count_distinct("order_id").alias("orders")))


def price_band_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Paid sales per list-price band, which price ranges carry the turnover."""
    return price_band_sales(read_table(spark, folder, "order_details"), order_events(spark, folder),
                            read_table(spark, folder, "goods"))


def rfm(events: DataFrame) -> DataFrame:
    pays = order_facts(events).filter(F.col("pay_ts").isNotNull())
    ref = events.filter(F.col("event_type") == "pay").agg(F.max(utc_date("event_ts"))).scalar()
    per = (pays.groupBy("user_id")
           .agg(F.max(utc_date("pay_ts")).alias("last_pay_date"), F.count(F.lit(1)).alias("frequency"),
                F.sum("pay_amount").cast("decimal(22,2)").alias("monetary")))
    return per.select("user_id", "last_pay_date", F.datediff(ref, "last_pay_date").cast("int").alias("recency_days"),
                      "frequency", "monetary")


def user_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value per paying user."""
    return rfm(order_events(spark, folder))


def repurchase_intervals(events: DataFrame) -> DataFrame:
    """Whole days between each user's consecutive paid orders, counted per gap length.

    A user's paid orders are ordered by first pay time, ties by order_id;
    every paid order after the user's first forms a pair with the one
    before it, and gap_days is the whole days between their pay times. The
    previous order comes from the two-level neighbour operator (per user and
    hour, chained across hours), so a user with a huge order history is not
    sorted in one task.
    """
    paid = order_facts(events).filter(F.col("pay_ts").isNotNull()).select("order_id", "user_id", "pay_ts")
    prev = neighbour_in_order(paid, ["user_id"], F.unix_micros("pay_ts"), "order_id", ["pay_ts"], MICROS_PER_HOUR)
    gap = F.floor((F.unix_micros("pay_ts") - F.unix_micros("prev_pay_ts")) / MICROS_PER_DAY).cast("int")
    gaps = prev.filter(F.col("prev_pay_ts").isNotNull()).select("user_id", gap.alias("gap_days"))
    return gaps.groupBy("gap_days").agg(F.count(F.lit(1)).alias("pairs"), F.count_distinct("user_id").alias("users"))


def repurchase_interval_days(spark: SparkSession, folder: str) -> DataFrame:
    """How many days users wait between consecutive paid orders: pairs and users per gap length."""
    return repurchase_intervals(order_events(spark, folder))


def top_spenders(events: DataFrame, n: int = 10) -> DataFrame:
    ranked = top_n(rfm(events), [F.col("monetary").desc(), F.col("user_id")], n)
    return ranked.select(F.col("rank").cast("int"), "user_id", "monetary", F.col("frequency").alias("paid_orders"))


def top_users_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """The ten users with the highest paid amount."""
    return top_spenders(order_events(spark, folder))


def coupon_usage(details: DataFrame) -> DataFrame:
    per = (details.groupBy(utc_date("create_ts").alias("order_date"))
           .agg(F.count_distinct("order_id").alias("orders"),
                F.count_distinct(F.when(F.col("coupon_reduce").isNotNull(), F.col("order_id"))).alias("coupon_orders"),
                F.coalesce(F.sum("coupon_reduce"), F.lit(0)).cast("decimal(20,2)").alias("coupon_total")))
    return per.withColumn("coupon_share", F.col("coupon_orders") / F.col("orders"))


def coupon_usage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with a coupon and the total reduction per day."""
    return coupon_usage(read_table(spark, folder, "order_details"))


def amount_histogram(events: DataFrame, width: int = 100) -> DataFrame:
    creates = events.filter((F.col("event_type") == "create") & F.col("amount").isNotNull())
    low = (F.floor(F.col("amount") / width) * width).cast("decimal(12,2)")
    return (creates.groupBy(low.alias("band_low"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(22,2)").alias("amount"))
            .select("band_low", (F.col("band_low") + width).cast("decimal(12,2)").alias("band_high"),
                    "orders", "amount"))


def order_amount_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Order totals in bands of 100."""
    return amount_histogram(order_events(spark, folder))


def category_best_sellers(wide: DataFrame, n: int = 10) -> DataFrame:
    per = (wide.filter(F.col("pay_ts").isNotNull() & F.col("cat1_id").isNotNull())
           .groupBy("cat1_id", "goods_id").agg(F.sum("sku_num").cast("long").alias("quantity")))
    ranked = top_n_per_group(per, ["cat1_id"], [F.col("quantity").desc(), F.col("goods_id")], n)
    return ranked.select("cat1_id", F.col("rank").cast("int"), "goods_id", "quantity")


def goods_sales_topn_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best-selling goods by paid quantity per level-1 category."""
    return category_best_sellers(wide_rows(spark, folder))


def month_to_date(events: DataFrame) -> DataFrame:
    pays = events.filter(F.col("event_type") == "pay")
    per = (pays.groupBy(utc_date("event_ts").alias("pay_date"))
           .agg(F.count(F.lit(1)).alias("pays"), F.sum("amount").cast("decimal(22,2)").alias("day_amount")))
    w = (Window.partitionBy(F.trunc("pay_date", "month")).orderBy("pay_date")
         .rowsBetween(Window.unboundedPreceding, 0))
    return per.withColumn("mtd_amount", F.sum("day_amount").over(w).cast("decimal(22,2)"))


def month_to_date_gmv(spark: SparkSession, folder: str) -> DataFrame:
    """Daily paid amount with its month-to-date running total."""
    return month_to_date(order_events(spark, folder, ("event_type", "amount", "event_ts")))


def week_over_week(events: DataFrame) -> DataFrame:
    """Per ISO week (Monday start, UTC): pay events and paid amount, the previous week's amount and the change.

    Paid amount is the sum of pay event amounts, as in the month-to-date
    report. The previous week is the calendar week before (null when it had
    no pays), so a gap week is never compared with an older one. It is joined
    by date, with one row per week on each side.
    """
    pays = events.filter(F.col("event_type") == "pay")
    per = (pays.groupBy(week_monday(utc_date("event_ts")).alias("week_start"))
           .agg(F.count(F.lit(1)).alias("pays"), F.sum("amount").cast("decimal(22,2)").alias("week_amount")))
    prev = per.select(F.date_add("week_start", 7).alias("week_start"), F.col("week_amount").alias("prev_week_amount"))
    out = per.join(prev, "week_start", "left")
    change = (F.col("week_amount") - F.col("prev_week_amount")).cast("double") / F.col("prev_week_amount").cast("double")
    return out.select("week_start", "pays", "week_amount", "prev_week_amount",
                      F.when(F.col("prev_week_amount") != 0, change).alias("change_rate"))


def weekly_gmv_change(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly paid turnover and its change against the week before."""
    return week_over_week(order_events(spark, folder, ("event_type", "amount", "event_ts")))


MIN_PAIR_SUPPORT = 3


def goods_pair_rules(details: DataFrame, events: DataFrame, min_support: int = MIN_PAIR_SUPPORT) -> DataFrame:
    """Association rules a -> b over paid-order baskets (Apriori, two levels).

    Goods below the minimum support cannot be in a frequent pair, so baskets
    are pruned to frequent goods before pairs are formed; pair counts are
    then aggregated map-side.
    """
    paid = events.filter(F.col("event_type") == "pay").select("order_id").distinct()
    baskets = details.select("order_id", "goods_id").distinct().join(paid, "order_id", "left_semi")
    n = baskets.agg(F.count_distinct("order_id")).scalar()
    single = baskets.groupBy("goods_id").agg(F.count(F.lit(1)).alias("_sup"))
    frequent = single.filter(F.col("_sup") >= min_support).select("goods_id")
    kept = baskets.join(frequent, "goods_id", "left_semi")
    half = pair_counts(kept, "order_id", "goods_id", count_col="pair_support").filter(
        F.col("pair_support") >= min_support)
    pairs = mirrored(half).select(F.col("a").alias("antecedent"), F.col("b").alias("consequent"), "pair_support")
    sa = single.select(F.col("goods_id").alias("antecedent"), F.col("_sup").alias("_sa"))
    sb = single.select(F.col("goods_id").alias("consequent"), F.col("_sup").alias("_sb"))
    return (pairs.join(sa, "antecedent").join(sb, "consequent")
            .select("antecedent", "consequent", "pair_support",
                    (F.col("pair_support") / F.col("_sa")).alias("confidence"),
                    ((F.col("pair_support") / F.col("_sa")) / (F.col("_sb") / n)).alias("lift")))


def frequent_goods_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Association rules between goods bought together in paid orders."""
    return goods_pair_rules(read_table(spark, folder, "order_details"), order_events(spark, folder))


# ------------------------------------------------------ receipt latency

RECEIPT_LATE_SECONDS = 30


def receipt_latency(events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Delay from the shop's pay event to the platform receipt, per payment channel.

    Pays and receipts are paired by transaction number (earliest pay per
    tx_no, ties by event_id; earliest receipt). Per channel of the pay (null
    as 'unknown'): matched pays, exact lower p50 and p90 and the maximum of
    receipt_ts - pay_ts in seconds, and the share of pairs more than 30
    seconds apart either way.
    """
    pays = latest_pay_per_tx(events)
    recs = receipts.groupBy("tx_no").agg(F.min("receipt_ts").alias("receipt_ts"))
    pairs = pays.join(recs, "tx_no").select(
        F.coalesce("pay_channel", F.lit("unknown")).alias("pay_channel"),
        seconds_between("receipt_ts", "pay_ts").alias("seconds"))
    pct = bracketed_percentiles(pairs, ["pay_channel"], "seconds", {"p50_seconds": 0.5, "p90_seconds": 0.9},
                                count_col="pays")
    extra = pairs.groupBy("pay_channel").agg(
        F.max("seconds").alias("max_seconds"),
        F.avg(F.when(F.abs(F.col("seconds")) > RECEIPT_LATE_SECONDS, 1.0).otherwise(0.0)).alias("late_share"))
    return pct.join(extra, "pay_channel").select("pay_channel", "pays", "p50_seconds", "p90_seconds", "max_seconds",
                                                 "late_share")


def latest_pay_per_tx(events: DataFrame) -> DataFrame:
    """The earliest pay event (ties by event_id) of each transaction number."""
    first = F.min(F.struct("event_ts", "event_id", "pay_channel"))
    return (events.filter((F.col("event_type") == "pay") & F.col("tx_no").isNotNull())
            .groupBy("tx_no").agg(first.alias("_p"))
            .select("tx_no", F.col("_p.event_ts").alias("pay_ts"), F.col("_p.pay_channel").alias("pay_channel")))


def payment_receipt_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Pay-to-receipt delay per payment channel, a reconciliation health report."""
    return receipt_latency(order_events(spark, folder), read_table(spark, folder, "pay_receipts"))


def buyer_mix(events: DataFrame) -> DataFrame:
    """Per UTC pay date: paying users, first-time payers and returning payers.

    A user's first pay date is the date of their earliest pay event; they are
    new on that date and returning on every later date they pay.
    """
    pays = (events.filter(F.col("event_type") == "pay")
            .select("user_id", utc_date("event_ts").alias("pay_date")).distinct())
    firsts = pays.groupBy("user_id").agg(F.min("pay_date").alias("_first"))
    tagged = pays.join(firsts, "user_id")
    return (tagged.groupBy("pay_date")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count(F.when(F.col("pay_date") == F.col("_first"), 1)).alias("new_buyers"))
            .withColumn("returning_buyers", F.col("buyers") - F.col("new_buyers")))


def new_vs_returning_buyers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily paying users split into first-time and returning payers."""
    return buyer_mix(order_events(spark, folder))


# --------------------------------------------------------- second purchase

def second_purchase_curve(events: DataFrame) -> DataFrame:
    """Per day since the first paid order, the share of buyers who have not yet come back.

    The product-limit estimate: users who bought once count as long as they could be
    watched, up to the last day in ``events``, and then leave without having
    returned. At most two orders a user leave each task.
    """
    orders = events.filter(F.col("event_type") == "pay").groupBy("order_id").agg(
        F.min(F.struct("event_ts", "user_id")).alias("p")).select("order_id", "p.*")
    firsts = top_n_per_group(orders, ["user_id"], [F.col("event_ts"), F.col("order_id")], 2)
    end = events.agg(F.max(utc_date("event_ts"))).scalar()
    first, second = F.min(utc_date("event_ts")), F.max(F.when(F.col("rank") == 2, utc_date("event_ts")))
    users = firsts.groupBy("user_id").agg(first.alias("first"), second.alias("second"))
    days = users.select(F.datediff(F.coalesce("second", end), "first").alias("day_n"), F.col("second").isNotNull().alias("back"))
    per_day = days.groupBy("day_n").agg(F.count_if("back").alias("returned"), F.count_if(~F.col("back")).alias("still_waiting"))
    every = per_day.agg(F.max("day_n").alias("last")).filter("last is not null").select(
        F.explode(F.sequence(F.lit(0), "last")).alias("day_n"))
    # One row a day from here on.
    later, so_far = Window.orderBy(F.desc("day_n")), Window.orderBy("day_n")
    filled = every.join(per_day, "day_n", "left").na.fill(0)
    at_risk = F.sum(F.col("returned") + F.col("still_waiting")).over(later)
    return (filled.withColumn("at_risk", at_risk)
            .select("day_n", "at_risk", "returned", "still_waiting",
                    F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far).alias("not_returned_share")))


def time_to_second_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Share of buyers who have not yet returned n days after their first order."""
    return second_purchase_curve(order_events(spark, folder, ("order_id", "user_id", "event_type", "event_ts")))
