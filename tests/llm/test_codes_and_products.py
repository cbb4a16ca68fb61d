"""Vector codes and exact products against plain loops, with odd vectors."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.llm import top_inner_products
from emporium.llm.top_inner_products import search, top_products
from emporium.llm.vector_codes import compress, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, rows int"


def frame(spark, vectors, dims):
    """The vectors with a few odd ones: null, empty, too short, and with parts that are null or not finite."""
    odd = [None, [], [1.0] * (dims - 1), [None] + [0.5] * (dims - 1), [float("nan")] * dims,
           [float("inf")] + [0.0] * (dims - 1)]
    rows = [(i, [float(c) for c in v], None if i % 7 == 0 else i % 3, "x", 1) for i, v in enumerate(vectors)]
    rows += [(10_000 + i * 20, v, 1, "x", 1) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize("spread", [2, 40, 4000])
def test_orchard_search_equals_looking_at_every_entry(spread):
    rng = np.random.default_rng(spread)
    book, x = rng.integers(-spread, spread, (64, 4)), rng.integers(-spread, spread, (3000, 4))
    book[40:50] = book[3:13]
    apart = ((x[:, None] - book) ** 2).sum(axis=2)
    best, reach = nearest_entries(x, book)
    assert (best == apart.argmin(axis=1)).all() and (reach == apart.min(axis=1)).all()


def plain_codes(whole, size, parts, rounds):
    """(codes, errors, books) with every entry compared."""
    split = whole.reshape(len(whole), parts, -1)
    books = [split[:size, p].copy() for p in range(parts)]
    for last in [False] * rounds + [True]:
        apart = [((split[:, p, None] - books[p]) ** 2).sum(axis=2) for p in range(parts)]
        codes = np.column_stack([a.argmin(axis=1) for a in apart])
        if last:
            return codes, sum(a.min(axis=1) for a in apart), books
        for p, book in enumerate(books):
            for e in set(codes[:, p]):
                book[e] = split[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()


@pytest.mark.parametrize("count", [5, 900])
def test_codes_equal_plain_codebooks(spark, count):
    x = np.random.default_rng(3).normal(size=(count, 64)).astype(np.float32)
    x[count // 2] = 0
    codes, errors, books = plain_codes(np.floor(256 * x.astype(float)).astype(np.int64), 64, 16, 2)
    rows, learned = compress(frame(spark, x, 64))
    got = {r.vec_id: (r.code, r.error) for r in rows.collect()}
    assert got == {i: ("".join(f"{c:02x}" for c in codes[i]), errors[i]) for i in range(count)}
    text = ",".join(str(c) for book in books for entry in book for c in entry)
    assert learned.digest() == sha256(text.encode()).hexdigest()
    back = learned.decode(codes)
    assert (((back - np.floor(256 * x.astype(float))) ** 2).sum(axis=1) == errors).all()


def test_codes_of_huge_and_uneven_vectors(spark):
    rows, _ = compress(frame(spark, [[3e38, -3e38, 0, 1, 2], [1, 2, 3, 4, 5]], 5), parts=2)
    assert {r.vec_id for r in rows.collect()} == {0, 1}


def test_codes_and_products_of_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    rows, books = compress(empty)
    assert rows.count() == 0 and books is None
    assert top_products(empty, F.lit(True)).count() == 0


def plain_products(x, asks, k):
    whole = np.floor(64 * x.astype(float)).astype(np.int64)
    out = set()
    for q in asks:
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:k]
        out |= {(int(q), rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)}
    return out


@pytest.mark.parametrize("copies", [0, 700])
def test_products_equal_brute_force(spark, copies):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(40, 1, 16)) + 0.2 * rng.normal(size=(40, 45, 16))).reshape(-1, 16).astype(np.float32)
    x[100:100 + copies] = x[100]
    x[900] = 0
    got = top_products(frame(spark, x, 16), F.col("vec_id") % 20 == 0)
    assert {tuple(r) for r in got.collect()} == plain_products(x, range(0, len(x), 20), 20)


def test_products_over_several_ranges(spark):
    # Two ranges and a little more, so that thresholds pass from a query's own range to the others.
    rng = np.random.default_rng(8)
    count = 2 * top_inner_products.RANGE_ROWS + 50
    x = rng.integers(-3, 4, (count, 4)).astype(np.float32)
    df = spark.range(count).select(F.col("id").alias("vec_id"))
    values = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = top_products(df.join(values, "vec_id"), F.col("vec_id") % 9000 == 0)
    assert {tuple(r) for r in got.collect()} == plain_products(x, range(0, count, 9000), 20)


def test_fewer_rows_than_asked_for(spark):
    x = np.eye(4, dtype=np.float32)
    got = top_products(frame(spark, x, 4), F.lit(True))
    assert {tuple(r) for r in got.collect()} == plain_products(x, range(4), 20)


def test_blocks_out_of_reach_are_not_scored():
    x = np.repeat(np.eye(8) * 10, top_inner_products.BLOCK_ROWS, axis=0)
    scored = []

    class Watched(np.ndarray):
        def __getitem__(self, item):
            if isinstance(item, slice) and len(scored) < 100:
                scored.append(item.start)
            return super().__getitem__(item)

    best, ids = search(x.view(Watched), np.arange(len(x)), np.eye(8)[:1], np.array([-1]), 5, np.array([top_inner_products.NONE]))
    assert ids.tolist() == [[0, 1, 2, 3, 4]] and (best == 10).all()
    assert len(scored) == 2 * 8 + 1  # two looks for the bounds of each block, then one block
