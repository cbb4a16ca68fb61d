"""Exact top-k search by inner product with block-at-a-time pruning.

Each dimension is a term with a weight in every vector. Vectors with the same
strongest term are neighbours in one order, cut into ranges and these into blocks.
A block keeps the largest and smallest weight of each term. Summed over a query's
terms they bound every score in the block.

A query takes blocks by falling bound and scores them whole through their
matrix, the forward index. It stops once the bound of the next block is below its
k-th best score, as nothing further on can enter the result. Queries whose turn is
the same block are scored together.

A query starts in its own range, where its likes are. The k-th score found
there is its threshold in all other ranges. Ranges and groups of queries have a
bounded size, so a task's memory does not grow with the data, and copies of one vector
are spread like any others.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.common import of_one_length, whole_numbers, with_places, written
from emporium.sources.tables import read_table

SCALE = 64
LARGEST = 2 ** 21  # of a scaled component, so that scores of up to 2,048 dimensions are exact in doubles
RANGE_ROWS = 32_768
BLOCK_ROWS = 512
QUERY_ROWS = 8_192
NONE = np.iinfo(np.int64).min


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def search(x: np.ndarray, ids: np.ndarray, q: np.ndarray, own: np.ndarray, k: int,
           floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best (scores, ids) of ``x`` for each row of ``q``, best first; unused places hold ``NONE``.

    ``own`` are ids to leave out, ``floor`` scores below which nothing is wanted.
    """
    starts = range(0, len(x), BLOCK_ROWS)
    high = np.array([x[a:a + BLOCK_ROWS].max(axis=0) for a in starts])
    low = np.array([x[a:a + BLOCK_ROWS].min(axis=0) for a in starts])
    bounds = (np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T).astype(np.int64)
    turns = np.argsort(-bounds, axis=1, kind="stable")
    best, best_ids = np.full((len(q), k), NONE), np.full((len(q), k), NONE)
    for turn in turns.T:
        needed = np.maximum(floor, best[:, -1])
        asks = np.flatnonzero(bounds[np.arange(len(q)), turn] >= needed)
        if not len(asks):
            break  # bounds only fall, and thresholds only rise
        asks = asks[np.argsort(turn[asks], kind="stable")]
        for rows in np.split(asks, np.flatnonzero(np.diff(turn[asks])) + 1):
            at = turn[rows[0]] * BLOCK_ROWS
            block = ids[at:at + BLOCK_ROWS]
            scores = (q[rows] @ x[at:at + BLOCK_ROWS].T).astype(np.int64)
            scores[own[rows, None] == block] = NONE
            some = scores.max(axis=1) >= np.maximum(needed[rows], NONE + 1)
            rows, scores = rows[some], scores[some]
            # Order by score, then by smaller id: the block's rows are sorted by id.
            key = np.where(scores == NONE, NONE, scores * BLOCK_ROWS + np.arange(len(block))[::-1])
            first = np.argpartition(-(key + 1), min(k, len(block)) - 1, axis=1)[:, :k]
            found = np.hstack([best[rows], np.take_along_axis(scores, first, axis=1)])
            found_ids = np.hstack([best_ids[rows], block[first]])
            order = np.lexsort((found_ids, -(found + 1)), axis=1)[:, :k]
            best[rows] = np.take_along_axis(found, order, axis=1)
            best_ids[rows] = np.take_along_axis(found_ids, order, axis=1)
    return best, best_ids


FOUND = "query_id long, vec_id long, score long"


def _search_range(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def found(rows: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(rows) or not len(queries):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        # Within a block rows are by id, so that ties go to the smaller one.
        order = np.argsort(rows["place"].to_numpy(), kind="stable")
        ids = rows["vec_id"].to_numpy()[order]
        order = order[np.lexsort((ids, np.arange(len(ids)) // BLOCK_ROWS))]
        own = queries["query_id"].to_numpy()
        scores, near = search(_matrix(rows["vector"])[order], rows["vec_id"].to_numpy()[order],
                              _matrix(queries["asked"]), own, k, queries["floor"].to_numpy())
        kept = scores != NONE
        return pa.table({"query_id": np.broadcast_to(own[:, None], kept.shape)[kept], "vec_id": near[kept],
                         "score": scores[kept]})

    return found


def top_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row the ``k`` other rows with the largest inner product.

    ``vectors`` holds vec_id and embedding; components count as floor(64 * x), those
    beyond 32,768 as that. Ties go to the smaller id; with fewer than ``k`` other rows all are
    listed. Vectors that are null or hold null or non-finite components take no
    part, nor do those whose length differs from the most common one, and rows without
    id. Rows that share an id count as one, with the greatest of their vectors. An empty table gives no rows.
    """
    whole = whole_numbers(F.col("embedding"), SCALE, LARGEST)
    rows = vectors.select("vec_id", whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = of_one_length(written(rows.filter("vector is not null and vec_id is not null"), "products-vectors"), "vector")
    rows = rows.groupBy("vec_id").agg(F.max("vector").alias("vector"), F.max("asks").alias("asks"))
    weights = F.transform("vector", F.abs)
    strongest = F.array_position(weights, F.array_max(weights)) * F.when(
        F.array_max("vector") == F.array_max(weights), 1).otherwise(-1)
    index = with_places(rows.select(F.lit("").alias("all"), strongest.alias("term"), "*"), "all", ["term", "vec_id"],
                        "products-order").withColumn("range", F.floor(F.col("place") / RANGE_ROWS))
    index = written(index.select("range", "place", "vec_id", "vector", "asks", "rows"), "products-index")

    def searched(entries: DataFrame, queries: DataFrame, *key: str) -> DataFrame:
        return entries.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(_search_range(k), FOUND)

    entries = index.select("range", "place", "vec_id", "vector")
    asking = index.filter("asks").select("range", F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"))
    home = written(searched(entries, asking.withColumn("floor", F.lit(int(NONE))), "range"), "products-home")
    worst = home.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).select(
        "query_id", F.when(F.col("n") == k, F.col("least")).alias("least"))
    # Every other range gets every query, dealt into groups; a range is copied once a group.
    size = index.agg(F.max("rows"), F.count_if("asks")).first()
    ranges, groups = -(-(size[0] or 0) // RANGE_ROWS), -(-size[1] // QUERY_ROWS)
    if ranges <= 1:
        found = home
    else:
        group = F.pmod(F.xxhash64("query_id"), F.lit(groups))
        others = F.array_except(F.sequence(F.lit(0).cast("long"), F.lit(ranges - 1).cast("long")), F.array("range"))
        queries = asking.join(worst, "query_id", "left").select(
            "query_id", "asked", F.coalesce("least", F.lit(int(NONE))).alias("floor"), group.alias("group"),
            F.explode(others).alias("range"))
        copies = entries.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
        found = home.unionByName(searched(copies, queries, "range", "group"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def top_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners of every twentieth vector among all embeddings."""
    return top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
