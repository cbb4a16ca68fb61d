"""Merging jobs give one answer whatever the batches, their order or repeats."""

import os
import tempfile

from pyspark.sql import functions as F

from emporium.plans import dims, orders, tables
from emporium.plans.summaries import write_user_daily
from emporium.plans.tables import merge_rows, stored_rows


def _rows(df, key):
    return sorted(tuple(r) for r in df.orderBy(*key).collect())


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def test_user_merge_any_split_and_replay(spark, odd):
    cdc = spark.read.parquet(f"{odd}/user_cdc.parquet")
    whole = dims.merge_user_changes(spark, _fresh("users-a-"), cdc)
    root = _fresh("users-b-")
    parts = cdc.randomSplit([0.3, 0.3, 0.4], seed=3)
    for part in reversed(parts):
        dims.merge_user_changes(spark, root, part)
    again = dims.merge_user_changes(spark, root, parts[0])  # replay an already merged batch
    assert _rows(again, ["user_id"]) == _rows(whole, ["user_id"])


def test_order_state_any_split_and_replay(spark, odd):
    events = spark.read.parquet(f"{odd}/order_events.parquet")
    whole = orders.order_status(events)
    root = _fresh("orders-")
    parts = events.randomSplit([0.5, 0.25, 0.25], seed=5)
    for part in (parts[2], parts[0], parts[1], parts[0]):
        last = orders.merge_order_events(spark, root, part)
    assert _rows(last, ["order_id"]) == _rows(whole, ["order_id"])


def test_history_daily_increments_equal_rebuild(spark, odd):
    cdc = spark.read.parquet(f"{odd}/user_cdc.parquet")
    full = dims.extend_user_history(spark, _fresh("hist-a-"), cdc)
    root = _fresh("hist-b-")
    days = sorted(r[0] for r in cdc.select(F.to_date("change_ts").alias("d")).distinct().collect())
    for d in days:
        last = dims.extend_user_history(spark, root, cdc.filter(F.to_date("change_ts") == d))
    assert _rows(last, ["change_id"]) == _rows(full, ["change_id"])
    merges, stored = stored_rows(spark, root)
    assert merges == len(days)
    current = dims.newest_history(stored).filter("is_current").select("user_id", "valid_from")
    assert _rows(current, ["user_id"]) == _rows(full.filter("is_current").select("user_id", "valid_from"), ["user_id"])


def test_history_merge_writes_only_touched_users(spark, odd):
    cdc = spark.read.parquet(f"{odd}/user_cdc.parquet").filter("user_id IS NOT NULL")
    root = _fresh("hist-c-")
    dims.extend_user_history(spark, root, cdc)
    one = cdc.limit(1).collect()[0].user_id
    again = dims.extend_user_history(spark, root, cdc.filter(F.col("user_id") == one))
    rewritten = stored_rows(spark, root)[1].filter("version = 2").select("user_id").distinct().collect()
    assert [r.user_id for r in rewritten] == [one]
    assert _rows(again, ["change_id"]) == _rows(dims.extend_user_history(spark, _fresh("hist-d-"), cdc), ["change_id"])


def test_full_merges_replace_older_folders(spark, monkeypatch):
    monkeypatch.setattr(tables, "FULL_EVERY", 3)
    root = _fresh("full-")

    def largest(df):
        return df.groupBy("k").agg(F.max("v").alias("v"))

    for n in range(1, 8):
        out = merge_rows(spark, root, spark.createDataFrame([(n % 4, n)], "k int, v int"), largest)
        assert _rows(out, ["k"]) == sorted({m % 4: m for m in range(1, n + 1)}.items())
        assert stored_rows(spark, root)[1].select("version").distinct().count() == (n if n < 3 else n % 3 + 1)


def test_second_run_continues_the_named_table(spark, odd):
    tables_at = _fresh("tables-")
    spark.conf.set("spark.emporium.tables", tables_at)
    try:
        first = _rows(orders.order_status_upsert(spark, odd), ["order_id"])
        assert _rows(orders.order_status_upsert(spark, odd), ["order_id"]) == first
    finally:
        spark.conf.unset("spark.emporium.tables")
    assert stored_rows(spark, f"{tables_at}/order_status_upsert")[0] == 2


def test_user_daily_recompute_one_date(spark, sf001):
    out = os.path.join(_fresh("uds-"), "t")
    write_user_daily(spark, sf001, out)
    before = {p: os.path.getmtime(os.path.join(out, p)) for p in os.listdir(out) if p.startswith("summary_date=")}
    target = sorted(before)[3].split("=")[1]
    full = spark.read.parquet(out).toPandas()
    write_user_daily(spark, sf001, out, date=target)
    after = {p: os.path.getmtime(os.path.join(out, p)) for p in os.listdir(out) if p.startswith("summary_date=")}
    assert set(after) == set(before)
    assert all(after[p] == before[p] for p in before if p != f"summary_date={target}")
    again = spark.read.parquet(out).toPandas()
    key = ["user_id", "summary_date"]
    assert again.sort_values(key).reset_index(drop=True).equals(full.sort_values(key).reset_index(drop=True))
