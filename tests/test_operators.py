"""Operators on small hand-made rows, including edge cases the shop data lacks."""

import datetime as dt

from pyspark.sql import functions as F

from emporium.operators.adjacent import last_value_before, neighbour_in_order
from emporium.operators.dedup import latest_by
from emporium.operators.interval_join import range_lookup
from emporium.operators.ranking import global_row_number
from emporium.operators.runs import date_runs
from emporium.operators.sessions import assign_sessions, summarise_sessions
from emporium.operators.sketches import heavy_hitter_candidates

T0 = dt.datetime(2026, 3, 2, 23, 50, 0)


def ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_sessions_split_only_on_gaps_over_the_limit(spark):
    rows = [
        ("a", 1, ts(0)), ("a", 2, ts(30)),            # exactly 30 minutes: same session
        ("a", 3, ts(60) + dt.timedelta(microseconds=1)),  # 30 min + 1 us: new session
        ("a", 4, ts(65)),                               # crosses the hour boundary inside a session
        ("b", 5, ts(0)), ("b", 6, ts(0)),               # equal times
        (None, 7, ts(0)), (None, 8, ts(10)),            # null key groups with itself
    ]
    df = spark.createDataFrame(rows, "k string, id long, t timestamp")
    out = {r["id"]: r["session_start"] for r in assign_sessions(df, ["k"], "t", "id", 1800).collect()}
    assert out[1] == out[2] == ts(0)
    assert out[3] == out[4] == ts(60) + dt.timedelta(microseconds=1)
    assert out[5] == out[6] == ts(0)
    assert out[7] == out[8] == ts(0)


def test_sessions_chain_across_many_buckets(spark):
    # One key, an event every 20 minutes for a day: a single session spanning 72 hour buckets.
    rows = [("hot", i, ts(20 * i)) for i in range(72)]
    df = spark.createDataFrame(rows, "k string, id long, t timestamp")
    starts = {r["session_start"] for r in assign_sessions(df, ["k"], "t", "id", 1800).collect()}
    assert starts == {ts(0)}


def test_latest_by_picks_greatest_order_with_ties_broken(spark):
    df = spark.createDataFrame([(1, 5, "x"), (1, 7, "y"), (1, 7, "y"), (2, 1, None)], "k int, v int, p string")
    got = {r["k"]: (r["v"], r["p"]) for r in latest_by(df, ["k"], ["v"]).collect()}
    assert got == {1: (7, "y"), 2: (1, None)}


def test_date_runs(spark):
    d = dt.date(2026, 3, 1)
    rows = [(1, d), (1, d + dt.timedelta(1)), (1, d + dt.timedelta(1)), (1, d + dt.timedelta(3)), (2, d)]
    df = spark.createDataFrame(rows, "u int, d date")
    got = sorted((r["u"], r["run_start"], r["days"]) for r in date_runs(df, ["u"], "d").collect())
    assert got == [(1, d, 2), (1, d + dt.timedelta(3), 1), (2, d, 1)]


def test_range_lookup_bounds_and_gaps(spark):
    ranges = spark.createDataFrame([(0, 99, "a"), (100, 70000, "b"), (200000, 200000, "c")],
                                   "s long, e long, name string")
    pts = spark.createDataFrame([(1, 0), (2, 99), (3, 100), (4, 70000), (5, 70001), (6, 200000), (7, None)],
                                "id int, n long")
    want = {1: "a", 2: "a", 3: "b", 4: "b", 5: None, 6: "c", 7: None}
    for limit in (1_000, 0):  # broadcast ranges, then ranges too large to broadcast
        got = {r["id"]: r["name"]
               for r in range_lookup(pts, "n", ranges, "s", "e", bucket_bits=4, broadcast_rows=limit).collect()}
        assert got == want


def test_heavy_hitter_candidates_keep_every_frequent_key(spark):
    # key 1 holds a third of the rows, keys 2..3 a tenth each, the rest are singletons.
    rows = [(1,)] * 300 + [(2,)] * 100 + [(3,)] * 100 + [(k,) for k in range(10, 510)]
    df = spark.createDataFrame(rows, "g long").repartition(7)
    cands = {r["g"] for r in heavy_hitter_candidates(df, "g", 19).collect()}
    assert {1, 2, 3} <= cands
    assert len(cands) <= 19


def test_previous_event_within_session_across_buckets(spark):
    rows = [("a", 1, ts(0), "x"), ("a", 2, ts(20), "y"),   # 23:50 and 00:10: different hour buckets
            ("a", 3, ts(70), "z"),                          # 50-minute gap: new session
            ("a", 4, ts(75), "w")]
    df = spark.createDataFrame(rows, "k string, id long, t timestamp, r string")
    got = {r["id"]: r["prev_r"] for r in assign_sessions(df, ["k"], "t", "id", 1800, prev_cols=["r"]).collect()}
    assert got == {1: None, 2: "x", 3: None, 4: "z"}


def test_global_row_number_matches_a_sorted_list(spark):
    # Ties on score (broken by id), a null score, and more rows than one task gets.
    rows = [(i, float((i * 7919) % 97) if i % 50 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, score double").repartition(13)
    order = [F.col("score").desc_nulls_last(), F.col("id")]
    got = [(r["rank"], r["id"]) for r in global_row_number(df, order).orderBy("rank").collect()]
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    assert got == [(k + 1, r[0]) for k, r in enumerate(expected)]


def test_global_row_number_of_empty_input(spark):
    df = spark.createDataFrame([], "id long, score double")
    assert global_row_number(df, [F.col("id")]).count() == 0


def _neighbours_brute_force(rows, following):
    by_key = {}
    for k, o, t, v in rows:
        if o is not None:
            by_key.setdefault(k, []).append((o, t, v))
    out = {}
    for items in by_key.values():
        items.sort()
        for i, (o, t, v) in enumerate(items):
            j = i + 1 if following else i - 1
            out[t] = items[j][2] if 0 <= j < len(items) else None
    return out


def test_neighbour_in_order_brute_force(spark):
    # A hot key spread over many buckets with empty buckets between, equal
    # order values broken by the tiebreak, a null key, one-row keys and a null order.
    rows = [("hot", (i * 37) % 1000, i, f"h{i}") for i in range(400)]
    rows += [("hot", 5, 1000 + i, f"tie{i}") for i in range(3)]
    rows += [(None, 10, 2000, "n1"), (None, 990, 2001, "n2"), ("one", 50, 3000, "solo"), ("x", None, 4000, "skip")]
    df = spark.createDataFrame(rows, "k string, o long, t long, v string")
    for following in (False, True):
        got = {r["t"]: r["nb_v"] for r in neighbour_in_order(
            df, ["k"], F.col("o"), "t", ["v"], bucket_width=64, prefix="nb_", following=following).collect()}
        assert got == _neighbours_brute_force(rows, following)


def test_last_value_before_brute_force(spark):
    # Values on some rows only, a hot key over many buckets, ties on order broken
    # by the tiebreak, a value-less key, a null key and a row whose order is null.
    rows = [("hot", (i * 53) % 2000, i, f"v{i}" if i % 3 == 0 else None) for i in range(500)]
    rows += [("hot", 7, 900 + i, None if i else "tie") for i in range(3)]
    rows += [("empty", 5, 1000, None), ("empty", 9, 1001, None), (None, 1, 1100, "n"), (None, 2, 1101, None),
             ("x", None, 1200, "gone")]
    df = spark.createDataFrame(rows, "k string, o long, t long, v string")
    got = {r["t"]: r["asof"] for r in last_value_before(df, ["k"], F.col("o"), "t", "v", 64, "asof").collect()}
    want = {}
    for k in {r[0] for r in rows}:
        items = sorted((o, t, v) for kk, o, t, v in rows if kk == k and o is not None)
        last = None
        for o, t, v in items:
            want[t] = last
            if v is not None:
                last = v
    assert got == want


def test_session_summaries_equal_sessions_of_events(spark):
    rows = [(k, i, f"p{i % 5}", 1_772_000_000 + (i * i * 37 + i * 611) % 40_000) for i in range(120) for k in ("a", None)]
    df = spark.createDataFrame(rows + [("a", 999, "lost", None)], "k string, id long, page string, s long")
    df = df.withColumn("t", F.timestamp_seconds("s"))
    got = summarise_sessions(df, ["k"], "t", "id", "page", 300)
    place = F.struct("t", "id", "page")
    want = (assign_sessions(df, ["k"], "t", "id", 300).groupBy("k", "session_start")
            .agg(F.max("t"), F.count("*"), F.min(place)["page"], F.max(place)["page"]))
    assert got.count() > 10
    assert sorted(map(str, got.collect())) == sorted(str(r) for r in want.toDF(*got.columns).collect())


def test_empty_category_tree(spark):
    from emporium.plans.dims import rollup_sales, tree_paths
    category = spark.createDataFrame([], "category_id long, parent_id long, cat_name string, cat_level int")
    goods = spark.createDataFrame([(1, 5)], "goods_id long, category_id long")
    lines = spark.createDataFrame([(1, 2, None)], "goods_id long, sku_num int, _amount decimal(12,2)")
    assert tree_paths(category).collect() == []
    assert rollup_sales(category, goods, lines).collect() == []
