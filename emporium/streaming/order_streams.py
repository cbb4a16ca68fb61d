"""Streaming jobs over order events and payment receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE, utc_date, utc_minute
from emporium.plans.tables import write_by_date
from emporium.session import table_root
from emporium.sources.tables import read_table_stream
from emporium.streaming.sinks import (BatchLog, folded_snapshot, on_dates, read_keyed_snapshot, read_optional,
                                      run_available, write_batch, write_keyed_snapshot)

# ---------------------------------------------------------- order timeout

PAY_DEADLINE_MICROS = 15 * MICROS_PER_MINUTE
OPEN_MICROS = 24 * MICROS_PER_HOUR  # an unpaid order is kept at hand for a day of event time
EARLIEST_SCHEMA = "order_id bigint, user_id bigint, create_us bigint, pay_us bigint"
EARLIEST_COLUMNS = ("order_id", "user_id", "create_us", "pay_us")


def _earliest(rows: DataFrame, create, pay) -> DataFrame:
    return rows.groupBy("order_id").agg(F.min("user_id").alias("user_id"), F.min(create).alias("create_us"),
                                        F.min(pay).alias("pay_us"))


def order_outcomes(earliest: DataFrame) -> DataFrame:
    """Outcome per order from its earliest create and pay times."""
    wait = F.col("pay_us") - F.col("create_us")
    outcome = (F.when(F.col("create_us").isNull(), "pay_without_create")
               .when(wait.between(0, PAY_DEADLINE_MICROS), "paid").otherwise("timeout"))
    return earliest.select(
        "order_id", "user_id", F.timestamp_micros("create_us").alias("create_ts"),
        F.timestamp_micros("pay_us").alias("pay_ts"),
        F.timestamp_micros(F.col("create_us") + PAY_DEADLINE_MICROS).alias("deadline"), outcome.alias("outcome"))


def order_timeout_stream(spark: SparkSession, source: str, run_dir: str, max_files: int | None = None) -> DataFrame:
    """Orders paid within 15 minutes, timed out, or paid without a create.

    What has to be remembered of an order are its earliest create and pay. Each
    micro-batch appends its own to a log of open orders. At the end of a run, orders
    that are settled (paid in time, or a day old) leave that log for a table by date of
    creation, so the next run works on its new events and the open orders only. The result
    takes the least times over both. Copies and late events, in whatever batch, therefore
    change nothing that they shouldn't.

    Orders that a run finds timed out are also written to a side output, one version
    per run. Should a payment in time reach the stream later still, the result shows it.
    """
    events = (read_table_stream(spark, source, "order_events", max_files)
              .filter(F.col("event_type").isin("create", "pay"))
              .select("order_id", "user_id", "event_type", F.unix_micros("event_ts").alias("us")))
    log = BatchLog(spark, run_dir)

    def sink(df: DataFrame, batch_id: int) -> None:
        kind = F.col("event_type")
        log.write("earliest", _earliest(df, F.when(kind == "create", F.col("us")), F.when(kind == "pay", F.col("us"))),
                  batch_id)

    run_available(events.writeStream.foreachBatch(sink), f"{run_dir}/checkpoints/orders")
    if log.last_batch >= 0:
        _settle_orders(spark, log, run_dir)
    every = _settled_orders(spark, run_dir).select(*EARLIEST_COLUMNS).unionByName(
        log.read("earliest", EARLIEST_SCHEMA).drop("batch"))
    return order_outcomes(_earliest(every, F.col("create_us"), F.col("pay_us")))


def _settled_orders(spark: SparkSession, run_dir: str) -> DataFrame:
    return read_optional(spark, f"{run_dir}/settled", EARLIEST_SCHEMA + ", batch int, create_date date")


def _settle_orders(spark: SparkSession, log: BatchLog, run_dir: str) -> None:
    """Report orders timed out, and keep only open ones in the log."""
    version = log.fold_number
    seen = _earliest(log.read("earliest", EARLIEST_SCHEMA), F.col("create_us"), F.col("pay_us")).withColumn(
        "create_date", utc_date(F.timestamp_micros("create_us"))).persist()
    last = F.greatest("create_us", "pay_us")
    newest = seen.agg(F.max(last)).first()[0]

    # A late copy of a create looks like an unpaid order until it meets the settled one, which has the same date.
    late = seen.join(order_outcomes(seen).filter(F.col("outcome") == "timeout"), "order_id", "left_semi")
    before = on_dates(_settled_orders(spark, run_dir), late.select("create_date")).join(late, "order_id", "left_semi")
    known = late.select(*EARLIEST_COLUMNS).unionByName(before.select(*EARLIEST_COLUMNS))
    outcomes = order_outcomes(_earliest(known, F.col("create_us"), F.col("pay_us")))
    write_batch(outcomes.filter(F.col("outcome") == "timeout"), f"{run_dir}/timed_out", version)

    in_time = (F.col("pay_us") - F.col("create_us")).between(0, PAY_DEADLINE_MICROS)
    settled = F.coalesce(in_time, F.lit(False)) | (last < F.lit(newest) - OPEN_MICROS)
    write_by_date(seen.filter(settled), f"{run_dir}/settled/batch={version}", "create_date")
    log.fold({"earliest": seen.filter(~settled).select(*EARLIEST_COLUMNS)})
    seen.unpersist()


def stream_order_timeout(spark: SparkSession, folder: str) -> DataFrame:
    """Orders not paid within 15 minutes of creation, from the event stream."""
    return order_timeout_stream(spark, folder, table_root(spark, "stream_order_timeout"))


# ---------------------------------------------------- pay reconciliation

MATCH_WINDOW_MICROS = 30 * 1_000_000
PAY_SIDE = "struct<us: bigint, event_id: bigint, order_id: bigint, amount: decimal(12,2)>"
RECEIPT_SIDE = "struct<us: bigint, amount: decimal(12,2)>"


def reconcile(pays: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per tx_no from logs of earliest pays (tx_no, pay) and receipts (tx_no, receipt)."""
    both = (pays.select("tx_no", "pay", F.lit(None).cast(RECEIPT_SIDE).alias("receipt"))
            .unionByName(receipts.select("tx_no", F.lit(None).cast(PAY_SIDE).alias("pay"), "receipt"))
            .groupBy("tx_no").agg(F.min("pay").alias("pay"), F.min("receipt").alias("receipt")))
    gap = F.abs(F.col("receipt.us") - F.col("pay.us"))
    status = (F.when(F.col("receipt").isNull(), "pay_only").when(F.col("pay").isNull(), "receipt_only")
              .when(gap <= MATCH_WINDOW_MICROS, "matched").otherwise("late_receipt"))
    return both.select(
        "tx_no", F.col("pay.order_id").alias("order_id"), F.timestamp_micros("pay.us").alias("pay_ts"),
        F.timestamp_micros("receipt.us").alias("receipt_ts"), F.col("pay.amount").alias("pay_amount"),
        F.col("receipt.amount").alias("receipt_amount"), status.alias("status"),
        (F.col("pay.amount") == F.col("receipt.amount")).alias("amount_match"))


def pay_reconciliation_stream(spark: SparkSession, source: str, run_dir: str, max_files: int | None = None) -> DataFrame:
    """Shop pay events matched with payment receipts by transaction number.

    Both feeds append the earliest pay or receipt per transaction of each
    micro-batch to a log of their own, and reading pairs the least of each.
    Neither feed waits for the other, and copies in later batches change
    nothing. Long logs are folded between runs. Lone sides are also written to side outputs, one version per run.
    """
    pays = (read_table_stream(spark, source, "order_events", max_files)
            .filter((F.col("event_type") == "pay") & F.col("tx_no").isNotNull())
            .select("tx_no", F.struct(F.unix_micros("event_ts").alias("us"), "event_id", "order_id", "amount").alias("side")))
    receipts = read_table_stream(spark, source, "pay_receipts", max_files).select(
        "tx_no", F.struct(F.unix_micros("receipt_ts").alias("us"), "amount").alias("side"))
    log, schemas = BatchLog(spark, run_dir), {"pay": f"tx_no string, pay {PAY_SIDE}",
                                              "receipt": f"tx_no string, receipt {RECEIPT_SIDE}"}
    for name, rows in (("pay", pays), ("receipt", receipts)):
        def sink(df: DataFrame, batch_id: int, name: str = name) -> None:
            log.write(name, df.groupBy("tx_no").agg(F.min("side").alias(name)), batch_id)

        run_available(rows.writeStream.foreachBatch(sink), f"{run_dir}/checkpoints/{name}")
    if log.is_long():
        log.fold({name: log.read(name, schema).groupBy("tx_no").agg(F.min(name).alias(name))
                  for name, schema in schemas.items()})
    sides = [log.read(name, schema) for name, schema in schemas.items()]
    result = reconcile(*sides)
    newest = max(log.next_batch, log.last_batch + 1)
    write_batch(result.filter(F.col("status") == "pay_only"), f"{run_dir}/unmatched_pays", newest)
    write_batch(result.filter(F.col("status") == "receipt_only"), f"{run_dir}/unmatched_receipts", newest)
    return result


def stream_pay_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Pay events against payment receipts, with unmatched sides set aside."""
    return pay_reconciliation_stream(spark, folder, table_root(spark, "stream_pay_reconciliation"))


# ------------------------------------------------------------ gmv by minute

GMV_SCHEMA = "pay_date date, minute_end timestamp, gmv decimal(22,2), paid_orders bigint"
PAY_COLUMNS = ("event_id", "order_id", "amount", "event_ts")


def _day_running_gmv(pays: DataFrame) -> DataFrame:
    """Per minute holding a pay: the day's paid sum and paid orders up to the minute's end."""
    pays = pays.withColumn("minute_end", F.timestamp_micros(F.unix_micros(utc_minute("event_ts")) + MICROS_PER_MINUTE))
    per_min = pays.groupBy("pay_date", "minute_end").agg(F.sum("amount").alias("_amt"))
    firsts = (pays.groupBy("pay_date", "order_id").agg(F.min("minute_end").alias("minute_end"))
              .groupBy("pay_date", "minute_end").agg(F.count(F.lit(1)).alias("_new_orders")))
    w = Window.partitionBy("pay_date").orderBy("minute_end").rowsBetween(Window.unboundedPreceding, 0)
    return (per_min.join(firsts, ["pay_date", "minute_end"], "left")
            .select("pay_date", "minute_end", F.sum("_amt").over(w).cast("decimal(22,2)").alias("gmv"),
                    F.sum(F.coalesce("_new_orders", F.lit(0))).over(w).cast("long").alias("paid_orders")))


def gmv_minute_stream(spark: SparkSession, source: str, run_dir: str, max_files: int | None = None) -> DataFrame:
    """Running paid turnover of the day, recomputed for each day a batch touches.

    Each batch stores its new pay events (those whose event_id is not stored
    yet) by pay date, then rebuilds the per-minute running totals of the
    dates it touched from everything stored for those dates. Late events
    simply touch their date again. Writes are keyed by batch id, so a
    replayed batch replaces its own earlier attempt.
    """
    stream = (read_table_stream(spark, source, "order_events", max_files)
              .filter(F.col("event_type") == "pay").select(*PAY_COLUMNS))
    store, log = f"{run_dir}/pays", BatchLog(spark, run_dir)

    def sink(df: DataFrame, batch_id: int) -> None:
        rows = df.dropDuplicates(["event_id"]).withColumn("pay_date", utc_date("event_ts")).cache()
        dates = rows.select("pay_date").distinct()
        stored = read_optional(spark, store, "event_id bigint, order_id bigint, amount decimal(12,2), "
                                             "event_ts timestamp, batch int, pay_date date")
        older = on_dates(stored.filter(F.col("batch") != batch_id), dates)
        new = rows.join(older.select("event_id"), "event_id", "left_anti")
        new.write.mode("overwrite").partitionBy("pay_date").parquet(f"{store}/batch={batch_id}")
        current = older.drop("batch").unionByName(new.select(*PAY_COLUMNS, "pay_date"))
        write_keyed_snapshot(log, "gmv", _day_running_gmv(current), dates, batch_id)
        rows.unpersist()

    run_available(stream.writeStream.foreachBatch(sink), f"{run_dir}/checkpoints/gmv")
    if log.is_long():
        log.fold(folded_snapshot("gmv", _read_gmv(log), ["pay_date"]))
    return _read_gmv(log)


def _read_gmv(log: BatchLog) -> DataFrame:
    return read_keyed_snapshot(log, "gmv", ["pay_date"], GMV_SCHEMA, "pay_date date")


def stream_gmv_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Minute-by-minute running paid turnover of each day."""
    return gmv_minute_stream(spark, folder, table_root(spark, "stream_gmv_by_minute"))
