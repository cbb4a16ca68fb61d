"""Neighbour search against brute force, revisit records against plain rules, and the whole pipeline."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from emporium.llm import nearest, warc_revisits


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 16))
    x = (centres[rng.integers(40, size=3000)] + 0.3 * rng.normal(size=(3000, 16))).astype(np.float32)
    x[100:400] = x[0]  # one very common vector
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0]), (9005, [None] + [1.0] * 15)]
    rows = [(i, v.tolist(), "") for i, v in enumerate(x)] + [(i, v, "") for i, v in odd] + [(0, x[0].tolist(), "")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, entry string")
    got = nearest.nearest(vectors, F.col("vec_id") % 50 == 0, k=10).toPandas()
    assert set(got.query_id) == set(range(0, 3000, 50)) and (got.groupby("query_id").size() == 10).all()
    wide, hits = x.astype(np.float64), 0
    for q, part in got.groupby("query_id"):
        scores = wide @ wide[q]
        assert np.allclose(scores[part.vec_id], part.score, rtol=1e-12) and q not in set(part.vec_id)
        scores[q] = -np.inf
        hits += len(set(part.vec_id) & set(np.lexsort((np.arange(3000), -scores))[:10].tolist()))
    assert hits / 600 >= 0.9
    few = nearest.nearest(vectors.filter("vec_id < 3"), F.lit(True), k=10)
    assert few.count() == 6 and nearest.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_recall_with_partitions_in_areas(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(200, 16))
    x = (centres[rng.integers(200, size=20_000)] + 0.4 * rng.normal(size=(20_000, 16))).astype(np.float32)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    entries = vectors.select(F.col("vec_id").alias("entry"), F.col("embedding").alias("vector"))
    router = nearest._learned_partitions(entries, len(x), levels=6, k=11, sample=2000)
    used = np.bincount(router.home(x.astype(np.float64)), minlength=64)
    assert (used > 0).sum() >= 48 and used.max() < len(x) / 10
    assert router.searched(x[::50].astype(np.float64)).mean() < 0.35
    got = nearest.nearest(vectors, F.col("vec_id") % 50 == 0, k=10, sample=2000, levels=6).toPandas()
    assert (got.groupby("query_id").size() == 10).all() and got.query_id.nunique() == 400
    hits = 0
    for q, part in got.groupby("query_id"):
        scores = x.astype(np.float64) @ x[q].astype(np.float64)
        scores[q] = -np.inf
        hits += len(set(part.vec_id) & set(np.argsort(-scores, kind="stable")[:10].tolist()))
    assert hits / 4000 >= 0.9


def test_an_id_with_two_vectors_counts_once(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [1.0, 1.0]), (3, [2.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest.nearest(vectors, F.col("vec_id") == 1, k=5).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 3, 1.0), (2, 2, 0.5)]


def test_graph_parts_are_balanced():
    graph = (np.arange(64)[:, None] + [1, 2, 3]) % 64
    assert np.bincount(nearest.balanced_parts(graph, 3, np.random.default_rng(0))).tolist() == [8] * 8


RECORDS = ("record_id long, warc_type string, url string, captured_at timestamp, headers map<string,string>, "
           "payload_digest string, base string")


def test_errors_and_partial_responses_are_no_base_of_a_revisit(spark):
    rows = [(i, kind, "http://shop.example/a", dt.datetime(2026, 1, 1, i, tzinfo=dt.timezone.utc), headers, None, "", status)
            for i, kind, status, headers in [  # made up for the test
                (1, "response", 503, {}), (2, "revisit", 304, {}), (3, "response", 200, {"ETag": '"v1"'}),
                (4, "response", 404, {}), (5, "response", 206, {"ETag": '"v1"'}), (6, "response", 301, {"ETag": '"v2"'}),
                (7, "response", None, {}), (8, "revisit", 304, {"ETag": '"v1"'})]]
    got = warc_revisits.resolve_revisits(spark.createDataFrame(rows, RECORDS + ", http_status int")).collect()
    assert {r.record_id: (r.response_id, r.outcome) for r in got} == {2: (None, "missing"), 8: (3, "resolved")}


def test_revisits_find_the_latest_matching_response(spark):
    at = lambda h: dt.datetime(2026, 1, 1, h, tzinfo=dt.timezone.utc)
    page = "http://Shop.example:80/a?q=1"
    rows = [  # made up for the test
        (1, "response", page, at(1), {"ETag": '"v1"', "Content-Length": "10", "Date": "1"}, "d1", ""),
        (2, "response", "http://shop.example/a?q=1#x", at(5), {"ETag": '"v2"', "Content-Length": "20", "X-Old": "o"}, "d2", ""),
        (3, "revisit", "HTTP://shop.example/a?q=1", at(4), {"etag": 'W/"v1"', "Date": "4", "content-length": "0"}, None, ""),
        (4, "revisit", page, at(6), {"etag": '"v1"'}, None, ""),
        (5, "revisit", page, at(23), None, None, ""),
        (6, "revisit", page, at(0), {"etag": '"v1"'}, None, ""),
        (7, "revisit", None, at(9), {}, None, ""), (8, "revisit", page, None, {}, None, ""),
        (9, "revisit", page, at(7), {}, "other", ""), (10, "request", page, at(7), {}, None, "")]
    records = spark.createDataFrame(rows, RECORDS).withColumn("http_status", F.when(F.col("warc_type") == "revisit", 304).otherwise(200))
    got = {r.record_id: r for r in warc_revisits.resolve_revisits(records).collect()}
    assert {i: (r.response_id, r.outcome) for i, r in got.items()} == {
        3: (1, "resolved"), 4: (2, "changed"), 5: (2, "resolved"), 6: (None, "missing"), 7: (None, "missing"),
        8: (None, "missing"), 9: (2, "changed")}
    assert got[3].headers == {"etag": 'W/"v1"', "content-length": "10", "date": "4"}
    assert got[5].headers == {"etag": '"v2"', "content-length": "20", "x-old": "o"} and got[4].headers is None
    assert warc_revisits.resolve_revisits(records.limit(0)).count() == 0


def test_canonical_urls(spark):
    urls = {"HTTPS://A.b:443/X#f": "https://a.b/X", "http://a.b": "http://a.b/", "http://a.b?Q=1": "http://a.b/?Q=1",
            "http://a.b:8080/": "http://a.b:8080/", "": "", " /x ": "/x"}
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.c for r in df.select("url", warc_revisits.canonical_url(F.col("url")).alias("c")).collect()} == urls


def test_pipeline_keeps_columns_and_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    kept, ids = docs, set()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, odd)
        assert kept.columns == docs.columns
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert 0.7 * docs.count() < len(ids) < docs.count()
    tokens = corpus_pipeline.run(spark, odd)
    assert {r.doc_id for r in tokens.select("doc_id").collect()} == ids
    assert tokens.filter("n_tokens < 10").count() == 0
