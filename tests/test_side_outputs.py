"""Streams write the rows they set aside where a reader can find them."""

import tempfile

from pyspark.sql import functions as F
from emporium.streaming import order_streams


def test_timeout_and_unmatched_side_outputs(spark, sf001):
    run = tempfile.mkdtemp(prefix="run-")
    result = order_streams.order_timeout_stream(spark, sf001, run)
    timed = spark.read.parquet(f"{run}/timed_out").select("order_id").distinct()
    timeouts = result.filter(F.col("outcome") == "timeout").select("order_id")
    assert timed.subtract(timeouts).count() == 0
    assert timeouts.subtract(timed).count() == 0

    run = tempfile.mkdtemp(prefix="run-")
    rec = order_streams.pay_reconciliation_stream(spark, sf001, run)
    pays = spark.read.parquet(f"{run}/unmatched_pays").select("tx_no")
    receipts = spark.read.parquet(f"{run}/unmatched_receipts").select("tx_no")
    assert sorted(r[0] for r in pays.collect()) == sorted(
        r[0] for r in rec.filter(F.col("status") == "pay_only").select("tx_no").collect())
    assert sorted(r[0] for r in receipts.collect()) == sorted(
        r[0] for r in rec.filter(F.col("status") == "receipt_only").select("tx_no").collect())
