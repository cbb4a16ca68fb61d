"""Copies and late events in later files leave the order streams' results as they would be in one batch."""

import datetime as dt
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from emporium.streaming import order_streams

START = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
EVENTS = pa.schema([("event_id", pa.int64()), ("order_id", pa.int64()), ("user_id", pa.int64()), ("event_type", pa.string()),
                    ("amount", pa.decimal128(12, 2)), ("tx_no", pa.string()), ("event_ts", pa.timestamp("us", "UTC"))])
RECEIPTS = pa.schema([("tx_no", pa.string()), ("amount", pa.decimal128(12, 2)), ("receipt_ts", pa.timestamp("us", "UTC"))])


def event(number, order, kind, minutes):
    return {"event_id": number, "order_id": order, "user_id": 7, "event_type": kind, "amount": Decimal("5.00"),
            "tx_no": f"t{order}" if kind == "pay" else None, "event_ts": START + dt.timedelta(minutes=minutes)}


def receipt(order, minutes):
    return {"tx_no": f"t{order}", "amount": Decimal("5.00"), "receipt_ts": START + dt.timedelta(minutes=minutes)}


# Order 1 is paid in time and its events come again days later; order 2 is paid five days late; of order 3's
# two pays the earlier arrives last; order 4 has a pay only.
FILES = [
    ([event(1, 1, "create", 0), event(2, 1, "pay", 5), event(3, 2, "create", 0), event(4, 3, "create", 0)], [receipt(1, 5)]),
    ([event(5, 3, "pay", 60), event(6, 4, "pay", 9000), event(1, 1, "create", 0)], [receipt(1, 5), receipt(9, 8000)]),
    ([event(2, 1, "pay", 5), event(7, 2, "pay", 7200), event(8, 3, "pay", 10)], [receipt(1, 5), receipt(3, 10)]),
]


def results(spark, batches):
    source, runs = tempfile.mkdtemp(prefix="landing-"), [tempfile.mkdtemp(prefix="run-") for _ in range(2)]
    for i, (events, receipts) in enumerate(batches):
        pq.write_table(pa.Table.from_pylist(events, EVENTS), f"{source}/order_events-{i}.parquet")
        pq.write_table(pa.Table.from_pylist(receipts, RECEIPTS), f"{source}/pay_receipts-{i}.parquet")
        orders = order_streams.order_timeout_stream(spark, source, runs[0])
        pays = order_streams.pay_reconciliation_stream(spark, source, runs[1])
    return sorted(map(tuple, orders.collect())), sorted(map(str, pays.collect())), orders, pays


def test_later_files_change_nothing_that_was_settled(spark):
    apart = results(spark, FILES)
    once = results(spark, [tuple(sum(side, []) for side in zip(*FILES))])
    assert apart[:2] == once[:2]
    assert {r.order_id: r.outcome for r in apart[2].collect()} == {1: "paid", 2: "timeout", 3: "paid", 4: "pay_without_create"}
    assert {r.tx_no: r.status for r in apart[3].collect()} == {
        "t1": "matched", "t2": "pay_only", "t3": "matched", "t4": "pay_only", "t9": "receipt_only"}
