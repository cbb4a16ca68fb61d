"""Approximate jobs meet their error bounds against exact answers computed here."""

import math

from pyspark.sql import functions as F

from emporium.plans import behavior, web


def test_distinct_ip_estimate_within_bound(spark, sf001):
    parsed = web.parsed_requests(spark, sf001)
    exact = parsed.groupBy(web.utc_hour("req_ts").alias("hour_start")).agg(F.count_distinct("ip").alias("x"))
    got = web.approx_hourly_ips(parsed).join(exact, "hour_start").collect()
    assert got and all(abs(r["ip_estimate"] - r["x"]) <= 0.05 * r["x"] + 1 for r in got)


def test_goods_viewer_estimate_within_bound_and_same_rows(spark, sf001):
    clean = behavior.clean_rows(spark, sf001)
    exact = (clean.filter((F.col("action") == "pv") & F.col("user_id").isNotNull())
             .groupBy("event_date", "goods_id").agg(F.count_distinct("user_id").alias("x")))
    est = behavior.approx_goods_uv(clean)
    assert est.count() == exact.count()
    got = est.join(exact, ["event_date", "goods_id"]).collect()
    assert len(got) == exact.count()
    assert all(abs(r["uv_estimate"] - r["x"]) <= 0.05 * r["x"] + 1 for r in got)


def test_sketches_of_goods_with_few_viewers_stay_exact_lists(spark):
    views = spark.range(200).selectExpr("id AS goods_id", "explode(sequence(1L, 200L)) AS n").selectExpr(
        "goods_id", "goods_id * 1000 + n AS user_id", "DATE'2026-03-02' AS event_date", "'pv' AS action")
    assert {r["uv_estimate"] for r in behavior.approx_goods_uv(views).collect()} == {200.0}


def test_latency_quantiles_rank_error(spark, sf001):
    parsed = web.parsed_requests(spark, sf001).select(web.route("path").alias("route"), "req_seconds")
    values = {}
    for r in parsed.collect():
        values.setdefault(r["route"], []).append(r["req_seconds"])
    for r in web.approx_latency(web.parsed_requests(spark, sf001)).collect():
        vs = values[r["route"]]
        n = len(vs)
        assert r["requests"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            assert v in vs
            assert sum(x <= v for x in vs) >= (q - 0.01) * n
            assert sum(x < v for x in vs) <= (q + 0.01) * n


def test_heavy_goods_exact_on_reported_and_complete(spark, sf001):
    clean = behavior.clean_rows(spark, sf001)
    pv = clean.filter(F.col("action") == "pv")
    n = pv.count()
    counts = {r["goods_id"]: r["c"] for r in pv.groupBy("goods_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["goods_id"]: r["pv_estimate"] for r in behavior.heavy_goods(clean).collect()}
    assert {g for g, c in counts.items() if c >= 0.01 * n} <= set(got)
    for g, est in got.items():
        assert counts[g] >= 0.005 * n
        assert counts[g] <= est <= counts[g] + 0.005 * n


def test_sample_rate_per_action_and_reproducible(spark, sf001):
    clean = behavior.clean_rows(spark, sf001)
    sample = behavior.stratified_sample(clean)
    n = {r["action"]: r["c"] for r in clean.groupBy("action").agg(F.count(F.lit(1)).alias("c")).collect()}
    k = {r["action"]: r["c"] for r in sample.groupBy("action").agg(F.count(F.lit(1)).alias("c")).collect()}
    for a, na in n.items():
        assert abs(k.get(a, 0) - 0.01 * na) <= 4 * math.sqrt(0.01 * na) + 2
    again = behavior.stratified_sample(clean.repartition(5))
    assert sorted(r["log_id"] for r in sample.collect()) == sorted(r["log_id"] for r in again.collect())
    assert sample.select("log_id").distinct().count() == sample.count()
