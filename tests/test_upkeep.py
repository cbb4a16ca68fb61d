"""Restated figures after partial and repeated loads, and the tables left after an erasure."""

import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from emporium.functions.time import utc_date
from emporium.plans import upkeep
from emporium.plans.behavior import clean_rows
from emporium.plans.oracle import oracle_queries
from tests.compare import assert_same, duck


def test_loading_date_by_date_with_repeats_gives_the_same_table(spark, odd):
    clean = clean_rows(spark, odd, "event_date", "recv_ts", "user_id", "action").withColumn("on", utc_date("recv_ts"))
    dates = sorted(r.on for r in clean.select("on").distinct().collect())
    first, middle, last = dates[:len(dates) // 3], dates[len(dates) // 3], dates[len(dates) // 3 + 1:]
    root = tempfile.mkdtemp(prefix="loads-")
    for load in (first, [middle], last, [middle], dates[-2:]):
        upkeep.load_received(clean.filter(F.col("on").isin(load)).drop("on"), root)
    assert_same(upkeep.restated_figures(spark, root), duck(odd, oracle_queries()["daily_metrics_restatement"]))


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_erasure_leaves_all_other_rows_as_they_were(spark, request, dataset):
    folder, out = request.getfixturevalue(dataset), tempfile.mkdtemp(prefix="erased-")
    receipts = upkeep.erase_users(spark, folder, out).toPandas()
    gone = set(receipts.user_id)
    for table, column in upkeep.USER_TABLES.items():
        before = pq.read_table(f"{folder}/{table}.parquet")
        after = pq.read_table(f"{out}/{table}.parquet")
        assert after.column_names == before.column_names
        assert before.num_rows == after.num_rows + receipts[column].sum()
        assert not gone & set(after["user_id"].to_pylist())
        key = before.column_names[0]
        kept = Counter(k for k, user in zip(before[key].to_pylist(), before["user_id"].to_pylist()) if user not in gone)
        assert Counter(after[key].to_pylist()) == kept
