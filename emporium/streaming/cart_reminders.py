"""Reminders for users who put goods in the cart and then buy nothing for an hour.

Each user has a state of their own with the cart and buy rows that are not settled
yet. A timer at the end of the first open hour wakes the user up as soon as
the watermark, and so every row of the hour, has passed it. Users are then settled in
the order of event time, whatever order their rows came in.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from emporium.functions.time import MICROS_PER_HOUR
from emporium.plans.behavior import _validated
from emporium.session import table_root
from emporium.sources.tables import read_table_stream
from emporium.streaming.behavior_streams import WATERMARK_DELAY, _is_late, _late_side_output
from emporium.streaming.sinks import read_optional, run_available

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
PENDING = "us bigint, log_id bigint, bought boolean, goods_id bigint"
REMINDERS = "user_id bigint, cart_us bigint, carts bigint, goods bigint"

Pending = tuple[int, int, bool, int]  # time, log_id, whether it is a buy, goods_id


def settle(rows: Iterable[Pending], until: int | None) -> tuple[list[tuple[int, int, int]], list[Pending]]:
    """Decide the waiting hours that end by ``until`` (all of them without one).

    Returns the reminders as (time of the first cart, carts, distinct goods),
    and the rows that later hours still need. Copies of a row count once.
    """
    rows, reminders = sorted(set(rows)), []
    while rows:
        start, _, bought, _ = rows[0]
        end = start + MICROS_PER_HOUR
        if until is not None and (start if bought else end) > until:
            break
        if bought:  # no hour is open
            rows = rows[1:]
            continue
        inside = next((i for i, row in enumerate(rows) if row[0] > end), len(rows))
        buy = next((i for i, row in enumerate(rows[:inside]) if row[2]), None)
        if buy is None:
            reminders.append((start, inside, len({row[3] for row in rows[:inside]})))
            rows = rows[inside:]
        else:
            rows = rows[buy + 1:]
    return reminders, rows


class CartWatch(StatefulProcessor):
    """Keeps a user's open rows and settles them once their hour has passed."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getListState("pending", PENDING)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        new = [(r.us, r.log_id, r.bought, r.goods_id) for r in rows]
        self._keep([tuple(r) for r in self.pending.get()] + new)
        return iter(())

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        reminders, rows = settle([tuple(r) for r in self.pending.get()], passed)
        self._keep(rows)
        for reminder in reminders:
            yield Row(user_id=key[0], cart_us=reminder[0], carts=reminder[1], goods=reminder[2])

    def _keep(self, rows: list[Pending]) -> None:
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if rows:
            self.pending.put(rows)
            first = min(rows)
            due = first[0] if first[2] else first[0] + MICROS_PER_HOUR
            self.handle.registerTimer(-(-due // 1000))
        else:
            self.pending.clear()

    def close(self) -> None:
        pass


def _open_hours(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Reminders of the hours still open in the stream's state, if no further row comes."""
    state = (spark.read.format("statestore").option("path", checkpoint).option("stateVarName", "pending").load())
    rows = state.select(F.col("key.user_id").alias("user_id"), "list_element.*")

    def ends(user: pd.DataFrame) -> pd.DataFrame:
        found, _ = settle(user[["us", "log_id", "bought", "goods_id"]].itertuples(index=False, name=None), None)
        return pd.DataFrame([(user.user_id.iloc[0], *r) for r in found], columns=["user_id", "cart_us", "carts", "goods"])

    return rows.groupBy("user_id").applyInPandas(ends, REMINDERS)


def cart_reminder_stream(spark: SparkSession, source: str, run_dir: str, max_files: int | None = None) -> DataFrame:
    """One row per waiting hour that ended without a purchase.

    Reminders go to an exactly-once file sink as soon as event time has passed their
    hour; rows received too late go to a side output. Hours that are still open when
    the input ends stay in the state, for the next run to go on with. The
    returned table holds them too, as they would end if nothing else came.
    """
    stream = read_table_stream(spark, source, "behavior_log", max_files)
    carts = (_validated(stream).filter(F.col("_reason").isNull() & ~_is_late() & F.col("user_id").isNotNull()
                                       & F.col("action").isin("cart", "buy"))
             .withWatermark("event_ts", WATERMARK_DELAY)
             .select("user_id", "event_ts", F.unix_micros("event_ts").alias("us"), "log_id",
                     (F.col("action") == "buy").alias("bought"), "goods_id"))
    reminders = carts.groupBy("user_id").transformWithState(CartWatch(), REMINDERS, "Append", "EventTime")
    checkpoint = f"{run_dir}/checkpoints/reminders"
    provider = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)  # the only store that keeps timers
    try:
        run_available(reminders.writeStream.format("parquet").option("path", f"{run_dir}/reminders"), checkpoint)
    finally:
        spark.conf.set(PROVIDER, provider)
    _late_side_output(stream, run_dir)
    sent = read_optional(spark, f"{run_dir}/reminders", REMINDERS)
    cart_ts = F.timestamp_micros("cart_us")
    return sent.unionByName(_open_hours(spark, checkpoint)).select(
        "user_id", cart_ts.alias("cart_ts"), F.timestamp_micros(F.col("cart_us") + MICROS_PER_HOUR).alias("remind_ts"),
        "carts", "goods")


def stream_cart_reminders(spark: SparkSession, folder: str) -> DataFrame:
    """Users to remind of their cart, an hour after they filled it."""
    return cart_reminder_stream(spark, folder, table_root(spark, "stream_cart_reminders"))
