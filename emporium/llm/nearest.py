"""Approximate nearest neighbours with learned partitions.

A bounded sample of the vectors is joined to its nearest neighbours, and this graph is
cut into equal parts by repeated spectral bisection, so that neighbours mostly share a
part. A small neural network then learns to tell from a vector alone in which parts
its neighbours lie. It assigns every vector to one partition and sends a query to the
most probable ones: few where it is sure, more where it is not. How sure it has
to be is set on sample queries whose true neighbours are known. Everything found in
these partitions is ranked by the exact inner product.

The number of partitions grows with the root of the data. Where one sample is too small
to tell them all apart, it only gives areas, and every area is partitioned by a
network of its own, fitted in a task on a sample of the area's vectors and of those
that ask there.

Equal vectors are one entry with their smallest ids, as no query needs more of them.
Large partitions are searched in blocks, so a task's memory does not grow with the data.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.common import sampled, written
from emporium.sources.tables import read_table

SAMPLE = 12_000
GRAPH_NEIGHBOURS = 10
HIDDEN = 128
BLOCK_VECTORS = 32_768
BLOCK_QUERIES = 8192
TARGET_RECALL = 0.97


def _neighbours(x: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows of ``x`` with the largest inner product for each query.

    ``own`` is the query's row in ``x``, which is left out; queries with a place beyond ``x`` aren't in it.
    """
    found = np.empty((len(queries), k), np.int64)
    for start in range(0, len(queries), 512):
        scores, places = queries[start:start + 512] @ x.T, own[start:start + 512]
        inside = np.flatnonzero(places < len(x))
        scores[inside, places[inside]] = -np.inf
        found[start:start + 512] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return found


def balanced_parts(graph: np.ndarray, levels: int, rng: np.random.Generator) -> np.ndarray:
    """Cut a neighbour graph into 2^levels parts of equal size.

    Each cut orders the nodes by the slowest-changing pattern over the edges,
    found by power iteration, and splits them at the median.
    """
    part = np.zeros(len(graph), np.int64)
    a, b = np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()
    for _ in range(levels):
        inside = part[a] == part[b]
        ends, others = np.concatenate([a[inside], b[inside]]), np.concatenate([b[inside], a[inside]])
        degree = np.bincount(ends, minlength=len(part)) + 1.0
        mass = np.bincount(part, degree)
        x = rng.normal(size=len(part))
        for _ in range(60):
            x -= (np.bincount(part, x * degree) / mass)[part]  # leave out the pattern that never changes
            x = (x + (np.bincount(ends, x[others], len(part)) + x) / degree) / 2
            x /= np.sqrt(np.bincount(part, x * x) + 1e-30)[part]
        order = np.lexsort((x, part))
        sizes = np.bincount(part)
        place = np.empty(len(part), np.int64)
        place[order] = np.arange(len(part)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        part = 2 * part + (place >= (sizes[part] + 1) // 2)
    return part


@dataclass
class Router:
    """A network with one hidden layer that gives each partition's probability for a vector."""

    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    enough: float = 1.0  # probability that the partitions searched must add up to

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        logits = np.maximum(x @ w1 + b1, 0) @ w2 + b2
        weights = np.exp(logits - logits.max(axis=1, keepdims=True))
        return weights / weights.sum(axis=1, keepdims=True)

    def searched(self, x: np.ndarray) -> np.ndarray:
        """For each vector which partitions to search."""
        p = self.probabilities(x)
        order = np.argsort(-p, axis=1, kind="stable")
        ranked = np.take_along_axis(p, order, axis=1)
        wanted = np.empty(p.shape, bool)
        np.put_along_axis(wanted, order, ranked.cumsum(axis=1) - ranked < self.enough, axis=1)
        return wanted

    def home(self, x: np.ndarray) -> np.ndarray:
        """The partition that each vector is stored in."""
        return self.probabilities(x).argmax(axis=1)


@dataclass
class AreaRouter:
    """A router to areas, and one to the partitions of each area."""

    areas: Router
    inner: dict[int, Router]
    parts: int  # partitions in an area, at most

    def searched(self, x: np.ndarray) -> np.ndarray:
        wanted = np.zeros((len(x), len(self.areas.layers[3]) * self.parts), bool)
        for area, asking in enumerate(self.areas.searched(x).T):
            if asking.any() and area in self.inner:
                found = self.inner[area].searched(x[asking])
                wanted[asking, area * self.parts:area * self.parts + found.shape[1]] = found
        return wanted

    def home(self, x: np.ndarray) -> np.ndarray:
        areas = self.areas.home(x)
        homes = areas * self.parts
        for area in self.inner.keys() & set(areas.tolist()):
            homes[areas == area] += self.inner[area].home(x[areas == area])
        return homes


def _learn(x: np.ndarray, target: np.ndarray, rng: np.random.Generator, rounds: int = 25) -> Router:
    """Fit to target distributions over partitions by Adam."""
    dims, parts = x.shape[1], target.shape[1]
    layers = [rng.normal(size=(dims, HIDDEN)) * (2 / dims) ** 0.5, np.zeros(HIDDEN),
              rng.normal(size=(HIDDEN, parts)) * (1 / HIDDEN) ** 0.5, np.zeros(parts)]
    mean, square, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(rounds):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
            hidden = np.maximum(x[rows] @ layers[0] + layers[1], 0)
            miss = (Router(tuple(layers)).probabilities(x[rows]) - target[rows]) / len(rows)
            back = miss @ layers[2].T * (hidden > 0)
            step += 1
            for i, g in enumerate((x[rows].T @ back, back.sum(axis=0), hidden.T @ miss, miss.sum(axis=0))):
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.99 * square[i] + 0.01 * g * g
                layers[i] -= 0.003 * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-8)
    return Router(tuple(layers))


def fit(x: np.ndarray, levels: int, k: int, recall: float = TARGET_RECALL, visitors: np.ndarray | None = None) -> Router:
    """Learn 2^levels partitions from sample vectors, and how many to search to find ``recall`` of ``k`` neighbours.

    ``visitors`` are vectors that look for neighbours among ``x`` but are not stored there.
    """
    rng = np.random.default_rng(11)
    if not levels or len(x) < 4 * 2 ** levels or len(x) <= max(k, GRAPH_NEIGHBOURS):
        return Router((np.zeros((x.shape[1], 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)))
    asking = x if visitors is None else np.concatenate([x, visitors])
    own = np.arange(len(asking))
    graph = _neighbours(x, asking, own, GRAPH_NEIGHBOURS)
    part = balanced_parts(graph[:len(x)], levels, rng)
    close = np.eye(2 ** levels)[part[graph]].sum(axis=1)
    close[:len(x)] += np.eye(2 ** levels)[part]
    near = close / close.sum(axis=1, keepdims=True)
    held = rng.permutation(len(asking))[:min(1000, len(asking) // 5)]
    learned = np.setdiff1d(own, held)
    router = _learn(asking[learned], near[learned], rng)
    p = router.probabilities(asking[held])
    truth = router.home(x)[_neighbours(x, asking[held], held, k)]
    order = np.argsort(-p, axis=1, kind="stable")
    ranked = np.take_along_axis(p, order, axis=1)
    before = np.empty_like(ranked)  # probability of the partitions searched before this one
    np.put_along_axis(before, order, ranked.cumsum(axis=1) - ranked, axis=1)
    needed = np.sort(np.take_along_axis(before, truth, axis=1).ravel())
    router.enough = float(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1e-9
    return router


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, at least one of them not zero."""
    wide = vector.cast("array<double>")
    finite = F.forall(wide, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(finite & F.exists(wide, lambda c: c != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _learned_partitions(entries: DataFrame, total: int, levels: int, k: int, sample: int) -> Router | AreaRouter:
    """Fit 2^levels partitions of the ``total`` entries on samples of at most ``sample`` vectors each."""
    def few(levels: int, recall: float) -> Router:
        chosen = _matrix(sampled(entries.select("entry", "vector"), "entry", sample).toArrow()["vector"])
        return fit(chosen, levels, k, recall)

    if not total:
        return Router((np.zeros((0, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)))
    if 100 * 2 ** levels <= sample:  # a sample can tell a hundredth of its size apart
        return few(levels, TARGET_RECALL)
    outer = levels // 2
    inner, recall = levels - outer, TARGET_RECALL ** 0.5
    areas = few(outer, recall)
    model = entries.sparkSession.sparkContext.broadcast(areas)

    @F.arrow_udf("array<struct<area: int, visits: boolean>>")
    def places(vector: pa.Array) -> pa.Array:
        x = _matrix(pa.chunked_array([vector]))
        found = [[{"area": int(a), "visits": bool(a != home)} for a in {home, *np.flatnonzero(wanted)}]
                 for home, wanted in zip(model.value.home(x), model.value.searched(x))]
        return pa.array(found, pa.list_(pa.struct([("area", pa.int32()), ("visits", pa.bool_())])))

    def learn(rows: pa.Table) -> pa.Table:
        visits = rows["visits"].to_numpy()
        x = _matrix(rows["vector"])
        router = fit(x[~visits], inner, k, recall, x[visits])
        return pa.table({"area": rows["area"][:1], "router": pa.array([pickle.dumps(router)], pa.binary())})

    # An area's vectors and its visitors are two groups, each with half of the sample.
    there = entries.select("entry", "vector", F.explode(places("vector")).alias("at")).select(
        "entry", "vector", "at.*", F.concat_ws("/", "at.area", "at.visits").alias("group"))
    chosen = sampled(written(there, "nearest-areas"), "entry", sample // 2, "group")
    fitted = chosen.select("area", "visits", "vector").groupBy("area").applyInArrow(learn, "area int, router binary")
    return AreaRouter(areas, {r.area: pickle.loads(r.router) for r in fitted.collect()}, 2 ** inner)


def _rank_block(k: int):
    """A function that finds the ``k`` entries nearest to each query of a block."""
    def rank(entries: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query": [], "entry": [], "score": []}
        if len(entries) and len(queries):
            x, ids = _matrix(entries["vector"]), entries["entry"].to_numpy()
            for start in range(0, len(queries), 128):
                part = queries.slice(start, 128)
                scores = _matrix(part["vector"]) @ x.T
                edge = -np.partition(-scores, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
                row, col = np.nonzero(scores >= edge[:, None])  # with all that tie for the last place
                order = np.lexsort((ids[col], -scores[row, col], row))
                row, col = row[order], col[order]
                first = np.searchsorted(row, row)
                kept = np.arange(len(row)) - first < k
                found["query"].append(part["query"].to_numpy()[row[kept]])
                found["entry"].append(ids[col[kept]])
                found["score"].append(scores[row[kept], col[kept]])
        return pa.table({c: pa.array(np.concatenate(v) if v else [], pa.float64() if c == "score" else pa.int64())
                         for c, v in found.items()})

    return rank


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, sample: int = SAMPLE,
            levels: int | None = None) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other rows of each query row by inner product.

    ``vectors`` holds vec_id and embedding. Vectors that are null, zero or not
    finite take no part, nor do those whose length differs from the most common
    one. Ties go to the smaller id. With fewer than ``k`` other rows, all are
    listed. Repeated rows count as one; of an id's different vectors the smallest counts. There are
    2^levels partitions, by default as many as suit the data, learned from at most
    ``sample`` vectors, and as many again for each area; every vector is indexed.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"), is_query.alias("asks")).filter(
        usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    one = F.min(F.struct("vector", (~F.col("asks")).alias("silent"))).alias("one")
    rows = written(rows.filter(F.size("vector") == (length["n"] if length else 0)).groupBy("vec_id").agg(one)
                   .select("vec_id", "one.vector", (~F.col("one.silent")).alias("asks")), "nearest-rows")

    # One entry per distinct vector, with as many of its ids as a query can need.
    turn = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    copies = rows.select("vector", "vec_id").withColumn("turn", turn).filter(F.col("turn") <= k + 1)
    entries = written(copies.groupBy("vector").agg(F.min("vec_id").alias("entry"),
                                                   F.sort_array(F.collect_list("vec_id")).alias("ids")), "nearest-entries")
    total = entries.count()
    if levels is None:  # every partition searched costs a query k results, so their number grows with the root
        levels = int(max(0, np.log2(max(1, total) ** 0.5 / 16)))
    router = _learned_partitions(entries, total, levels, k, sample)
    model = spark.sparkContext.broadcast(router)

    @F.arrow_udf("int")
    def home(vector: pa.Array) -> pa.Array:
        return pa.array(model.value.home(_matrix(pa.chunked_array([vector]))), pa.int32())

    @F.arrow_udf("array<int>")
    def route(vector: pa.Array) -> pa.Array:
        return pa.array([np.flatnonzero(r) for r in model.value.searched(_matrix(pa.chunked_array([vector])))],
                        pa.list_(pa.int32()))

    indexed = written(entries.select("entry", "vector", home("vector").alias("part")), "nearest-index")
    asking = rows.filter("asks").select("vector").distinct().join(entries, "vector").select(
        F.col("entry").alias("query"), "vector")
    asked = written(asking.select("query", "vector", F.explode(route("vector")).alias("part")), "nearest-queries")

    blocks = indexed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("entry_blocks"))
    query_blocks = asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("query_blocks"))
    blocks = written(blocks.join(query_blocks, "part"), "nearest-blocks")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    keys = ["part", "entry_block", "query_block"]
    left = (indexed.join(blocks, "part").withColumn("entry_block", F.pmod(F.xxhash64("entry"), F.col("entry_blocks")))
            .withColumn("query_block", every("query_blocks")).select(*keys, "entry", "vector"))
    right = (asked.join(blocks, "part").withColumn("query_block", F.pmod(F.xxhash64("query"), F.col("query_blocks")))
             .withColumn("entry_block", every("entry_blocks")).select(*keys, "query", "vector"))
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        _rank_block(k + 1), "query long, entry long, score double")

    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "entry"))
    near = near.withColumn("best", best).filter(F.col("best") <= k + 1)
    hits = near.join(entries.select("entry", "ids"), "entry").select("query", "score", F.explode("ids").alias("vec_id"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    hits = hits.withColumn("best", F.row_number().over(order)).filter(F.col("best") <= k + 1)
    # A query vector may be asked for by many rows; each leaves out itself only.
    askers = (rows.filter("asks").select(F.col("vec_id").alias("query_id"), "vector")
              .join(entries.select(F.col("entry").alias("query"), "vector"), "vector").select("query_id", "query"))
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (askers.join(hits, "query").filter("query_id != vec_id").withColumn("rank", F.row_number().over(own))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all embeddings."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
