"""Jobs without a SQL statement checked against plain-Python brute force."""

import json
import unicodedata
from collections import Counter, defaultdict

import pytest

from pyspark.sql import functions as F

from emporium.plans import behavior


def _clean_pandas(spark, folder):
    return behavior.clean_rows(spark, folder).toPandas()


def _keyword(kw):
    s = " ".join(unicodedata.normalize("NFKC", kw).lower().split())
    return s or None


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_top_search_keywords_brute_force(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    clean = _clean_pandas(spark, folder)
    counts = defaultdict(Counter)
    for r in clean[clean.action == "pv"].itertuples():
        if r.props is None:
            continue
        try:
            p = json.loads(r.props)
        except ValueError:
            continue
        if not isinstance(p, dict) or p.get("src") != "search" or not isinstance(p.get("kw"), str):
            continue
        k = _keyword(p["kw"])
        if k:
            counts[r.event_date][k] += 1
    want = set()
    for d, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        want |= {(str(d), i + 1, k, n) for i, (k, n) in enumerate(ranked)}
    got = {(str(r["event_date"]), r["rank"], r["keyword"], r["searches"])
           for r in behavior.top_search_keywords(spark, folder).collect()}
    assert got == want


def test_keyword_variants_merge(spark):
    # Made-up search words: case, full-width letters and spacing variants of one keyword.
    rows = [("ＰＨＯＮＥ  case",), ("phone case",), (" Phone\tCase ",), ("PHONE　CASE",)]
    df = spark.createDataFrame(rows, "kw string")
    got = {r[0] for r in df.select(behavior.normalize_keyword("kw")).collect()}
    assert got == {"phone case"}


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_identity_components_brute_force(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    clean = _clean_pandas(spark, folder)
    edges = clean[clean.user_id.notna()][["user_id", "device_id"]].drop_duplicates()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, d in edges.itertuples(index=False):
        a, b = find(("user", int(u))), find(("device", d))
        if a != b:
            parent[a] = b
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    want = set()
    for members in groups.values():
        users = [k for t, k in members if t == "user"]
        devs = [k for t, k in members if t == "device"]
        for t, k in members:
            want.add((t, str(k), min(users), len(users), len(devs)))
    got = {(r["node_type"], r["node_key"], r["identity_id"], r["component_users"], r["component_devices"])
           for r in behavior.id_mapping_components(spark, folder).collect()}
    assert got == want


def test_ingest_quarantine_partitions_input(spark, odd):
    raw = spark.read.parquet(f"{odd}/behavior_log.parquet")
    clean = behavior.clean_behavior(raw)
    bad = behavior.behavior_quarantine(raw)
    ids = raw.select("log_id").distinct().count()
    assert clean.count() + bad.count() == ids
    assert clean.join(bad, "log_id").count() == 0
    assert set(r[0] for r in bad.select("reason").distinct().collect()) <= {"unknown_action", "bad_clock", "missing_time"}
    assert clean.filter(~F.col("action").isin("pv", "fav", "cart", "buy")).count() == 0


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_search_keyword_conversion_brute_force(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    clean = _clean_pandas(spark, folder)
    clean = clean[clean.event_ts.notna()]
    by_key = defaultdict(list)
    for r in clean.itertuples():
        key = ("user", int(r.user_id)) if r.user_id == r.user_id and r.user_id is not None else ("device", r.device_id)
        by_key[key].append(r)
    gap = 1800
    per_kw = defaultdict(lambda: [0, 0, 0, 0])
    for events in by_key.values():
        events.sort(key=lambda r: (r.event_ts, r.log_id))
        sessions, prev = [], None
        for r in events:
            if prev is None or (r.event_ts - prev).total_seconds() > gap:
                sessions.append([])
            sessions[-1].append(r)
            prev = r.event_ts
        for s in sessions:
            carts = [r.event_ts for r in s if r.action == "cart"]
            buys = [r.event_ts for r in s if r.action == "buy"]
            first, count = {}, Counter()
            for r in s:
                if r.action != "pv" or r.props is None:
                    continue
                try:
                    p = json.loads(r.props)
                except ValueError:
                    continue
                if not isinstance(p, dict) or p.get("src") != "search" or not isinstance(p.get("kw"), str):
                    continue
                k = _keyword(p["kw"])
                if k:
                    count[k] += 1
                    first.setdefault(k, r.event_ts)
            for k, t in first.items():
                acc = per_kw[k]
                acc[0] += count[k]
                acc[1] += 1
                acc[2] += any(c >= t for c in carts)
                acc[3] += any(b >= t for b in buys)
    want = {k: tuple(v) for k, v in per_kw.items()}
    got_rows = behavior.search_keyword_conversion(spark, folder).collect()
    got = {r["keyword"]: (r["searches"], r["search_sessions"], r["cart_sessions"], r["buy_sessions"]) for r in got_rows}
    assert got == want
    assert all(r["buy_rate"] == r["buy_sessions"] / r["search_sessions"] for r in got_rows)
    assert len(want) > 0
