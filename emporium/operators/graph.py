"""Connected components and cores of large graphs.

Every round is a few joins and hash aggregates over the edges, and its result is
stored, so a lost executor repeats one round and no node's neighbours are ever
collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); the root is the component's smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours are
    linked to its smallest one, then its smaller ones. A chain gets shorter by a
    factor each time, so the number of rounds grows with the logarithm of its length.
    """
    loops = edges.filter("a = b").select("a", "b")
    edges = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "graph-edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        links = F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))
        small = large.join(least, "a").select(F.explode(links).alias("_")).select("_.*").filter("a > b").distinct()
        edges = stored(small, "graph-edges")
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before or not state[0]:
            break
        before = state
    roots = edges.select("b", "b").union(loops).distinct()
    return edges.toDF("node", "root").union(roots).groupBy("node").agg(F.min("root").alias("root"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Label every node with the smallest ``left`` id of its component.

    ``left`` must be orderable (ids). Returns (left_labels, right_labels) with columns
    (node, label). Left nodes that share a right one are linked to the smallest of
    them, so there are no more links than edges.
    """
    e = stored(edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct(), "graph-edges")
    first = e.groupBy("r").agg(F.min("l").alias("b"))
    left_label = stored(components(e.join(first, "r").select(F.col("l").alias("a"), "b")).toDF("node", "label"),
                        "graph-labels")
    right_label = first.join(left_label, first.b == left_label.node).select(F.col("r").alias("node"), "label")
    return left_label, right_label


def _supported(ends: DataFrame, node: str) -> DataFrame:
    """(node, core): the greatest k for which k of the node's neighbours have ``core`` k or more."""
    counts = ends.groupBy(node, "core").agg(F.count("*").alias("n"))
    reached = F.sum("n").over(Window.partitionBy(node).orderBy(F.desc("core")))
    return (counts.withColumn("k", F.least("core", reached.cast("int"))).groupBy(node).agg(F.max("k").alias("core")))


def bipartite_cores(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """(node, links, core) for the left and the right nodes of distinct edges.

    A node's core number is the greatest k for which it belongs to a set of nodes
    that each have k links within the set. Every node starts with its number of
    links, and lowers it to what its neighbours support until nothing changes. Neighbours
    are counted per number first, so a node with very many is combined in many tasks.
    """
    e = stored(edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct(), "core-edges")
    links = [stored(e.groupBy(side).agg(F.count("*").cast("int").alias("links")), "core-links") for side in ("l", "r")]
    lefts, total = links[0].select("l", F.col("links").alias("core")), None
    while True:
        rights = stored(_supported(e.join(lefts, "l"), "r"), "core-numbers")
        lefts = stored(_supported(e.join(rights, "r"), "l"), "core-numbers")
        now = lefts.agg(F.sum("core")).first()[0]
        if now == total or now is None:
            break
        total = now
    return tuple(n.join(c, side).select(F.col(side).alias("node"), F.col("links").cast("long").alias("links"), "core")
                 for n, c, side in ((links[0], lefts, "l"), (links[1], rights, "r")))
