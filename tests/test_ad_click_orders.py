"""Orders after clicks at the edges of the half hour, with ties."""

import datetime as dt

from emporium.streaming.ad_order_streams import following_orders


def test_edges_and_ties(spark):
    def at(minute, micros=0):
        return dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute, microseconds=micros)

    clicks = spark.createDataFrame([(1, 7, 1, at(0)), (2, 7, 1, at(30)), (3, 7, 1, at(-1)), (4, None, 1, at(0)),
                                    (5, 7, 1, at(30, 1)), (6, 8, 1, at(0))],
                                   "click_id long, user_id long, ad_id long, click_ts timestamp")
    orders = spark.createDataFrame([(21, (at(30), 1, 7, None)), (20, (at(30), 2, 7, None)), (22, (at(31), 3, 7, None)),
                                    (23, (at(0), 4, None, None))],
                                   "order_id long, placed struct<event_ts: timestamp, event_id: long, user_id: long, "
                                   "amount: decimal(12,2)>")
    got = {r.click_id: r.order_id for r in following_orders(clicks, orders).collect()}
    assert got == {1: 20, 2: 20, 3: None, 4: None, 5: 22, 6: None}
