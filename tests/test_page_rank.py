"""PageRank against an exact solution of its linear equations."""

import numpy as np
import pytest

from emporium.operators.page_rank import page_rank
from emporium.plans import web


def solve(links, damping=0.85):
    pages = sorted({p for link in links for p in link})
    at = {p: i for i, p in enumerate(pages)}
    passes = np.zeros((len(pages), len(pages)))
    for source, target in links:
        passes[at[target], at[source]] = 1
    out, into = passes.sum(axis=0), passes.sum(axis=1)
    shares = np.where(out > 0, passes / np.maximum(out, 1), 1 / len(pages))
    rank = np.linalg.solve(np.eye(len(pages)) - damping * shares, np.full(len(pages), (1 - damping) / len(pages)))
    return {p: (into[i], out[i], pytest.approx(rank[i], rel=1e-7)) for p, i in at.items()}


def ranks(df):
    return {r[0]: (r["inlinks"], r["outlinks"], r["page_rank"]) for r in df.collect()}


@pytest.mark.parametrize("links", [
    [("a", "b")],
    [("a", "b"), ("b", "a")],
    [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "a"), ("c", "e")],
])
def test_small_graphs(spark, links):
    assert ranks(page_rank(spark.createDataFrame(links, "source string, target string"))) == solve(links)


def test_no_links(spark):
    assert page_rank(spark.createDataFrame([], "source string, target string")).collect() == []


def test_site_pages(spark, odd):
    links = [tuple(r) for r in web.followed_links(web.parsed_requests(spark, odd)).collect()]
    assert ranks(web.site_page_rank(spark, odd)) == solve(links)


def test_followed_links(spark):
    site = "https://shop.example.com"
    # Made-up requests: (path, referer).
    views = [("/b?x=1", site), ("/b", f"{site}?q=2"), ("/b", f"{site}/a?z"), ("/b", f"{site}/b"), ("?p", f"{site}/a"),
             ("/b", f"{site}.evil/a"), ("/b", f"{site}/static/x.css"), ("/b", None), ("/static/y.js", f"{site}/a")]
    parsed = spark.createDataFrame([("GET", 200, p, r) for p, r in views],
                                   "method string, status int, path string, referer string")
    assert sorted(map(tuple, web.followed_links(parsed).collect())) == [("/", "/b"), ("/a", "/"), ("/a", "/b")]
