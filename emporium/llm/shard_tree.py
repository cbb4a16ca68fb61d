"""Sharding by a hierarchical weighted hash tree.

The tree has regions, racks within them and shards within those, each with a
weight. A document descends from the root: at every level each child draws a
number from the hash of the document's id and the child's name, scaled by its
weight, and the lowest draw wins. A child is then chosen in proportion to its
weight, without any table of assignments.

When a weight changes, the draws of all other children stay as they were, so
documents move only into or out of the subtree that changed. A new shard joins
as a region of its own; the rows that it takes go to it alone.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.sources.tables import read_table

Tree = dict[str, dict[str, dict[int, float]]]

SLOT_BUCKETS = 1024


def even_tree(shards: int, regions: int = 4, racks: int = 2) -> Tree:
    """``shards`` shards of equal weight, spread over ``regions`` with ``racks`` each."""
    tree: Tree = {}
    for shard in range(shards):
        region, rack = f"region-{shard % regions}", f"rack-{shard // regions % racks}"
        tree.setdefault(region, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def with_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard, in a region of its own."""
    return tree | {f"region-of-{shard}": {"rack-0": {shard: weight}}}


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def shard_of(doc_id: Column, tree: Tree) -> Column:
    """The shard of each id; rows with a null id share one shard."""
    if not tree or _weight(tree) <= 0:
        raise ValueError("the tree needs a shard with a positive weight")
    chosen, level = F.lit(0), [("", tree)]
    while isinstance(level[0][1], dict):
        below, children = [], []
        for path, node in level:
            kids = []
            for name, child in node.items():
                if (weight := _weight(child)) > 0:
                    at = child if isinstance(child, dict) else name
                    label = zlib.crc32(f"{path}/{name}".encode())
                    index = len(below) if isinstance(child, dict) else name
                    kids.append(F.struct(F.lit(label).alias("label"), F.lit(weight).alias("weight"),
                                         F.lit(index).alias("index")))
                    below.append((f"{path}/{name}", at))
            children.append(F.array(*kids))

        def draw(child: Column) -> Column:
            bits = F.shiftrightunsigned(F.xxhash64(doc_id, child["label"]), 11)
            return F.struct((-F.log((bits + 0.5) / 2.0 ** 53) / child["weight"]).alias("draw"), child["index"])

        chosen = F.array_min(F.transform(F.get(F.array(*children), chosen), draw))["index"]
        level = below
    return chosen.cast("int")


def assign(docs: DataFrame, tree: Tree, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row.

    ``size`` is the text's UTF-8 bytes plus 16 for the row; null text has
    none and the checksum of an empty one. ``slot`` numbers a shard's rows
    from 0 without gaps, repeated rows included. Rows are numbered within
    hash buckets of a shard, and bucket totals give each bucket its first
    number, so no task sorts a whole shard.
    """
    key = F.col(f"`{doc_id}`")
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    place = (shard_of(key, tree).alias("shard"), F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(SLOT_BUCKETS)).alias("b"))
    before = Window.partitionBy("shard").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (docs.select(*place).groupBy("shard", "b").count()
              .select("shard", "b", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    rows = docs.select(key.alias("doc_id"), (F.octet_length(body) + F.lit(16)).cast("long").alias("size"),
                       F.crc32(body).alias("text_crc32"), *place)
    within = F.row_number().over(Window.partitionBy("shard", "b").orderBy("doc_id", "text_crc32", "size"))
    return (rows.withColumn("within", within).join(firsts, ["shard", "b"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("within") - 1).alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 40 shards, and where each would be with one shard more."""
    tree = even_tree(40)
    return assign(read_table(spark, folder, "documents"), tree).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("doc_id"), with_shard(tree, 40)).alias("grown_shard"))
