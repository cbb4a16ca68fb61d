"""A Merkle manifest of a dataset: one hash for all rows, and a short proof for each.

Every row is hashed to a leaf. The leaves of a source, by id, form a tree in
which three neighbours are hashed to one node of the next level, until one is
left. The sources' roots form such a tree again. A row is proved by the nodes
beside its path to the root: change the row, and the path leads to another root.

Trees are stored in aligned blocks of ``LEVELS`` levels. A block's nodes lie in
van Emde Boas order: a block is split at half its height, the upper half comes
first and then each lower part, all split in the same way again. Whatever the
size of a cache line or page, a path then crosses few of them. ``address`` finds
a node by arithmetic, both when a block is built and when siblings are read.

The roots of one layer of blocks are the leaves of the next, so each layer has
2,187 times fewer rows than the one below. Proofs go the other way: a block gets
the path above its root and hands each leaf its own. A source with a third of all
rows has many blocks, dealt over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.common import with_places, written
from emporium.sources.tables import read_table

FAN_OUT = 3
LEVELS = 8
BLOCK_LEAVES = FAN_OUT ** (LEVELS - 1)
DIGEST = 32
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


# ------------------------------------------------------------------ one block

def nodes_in(levels: int) -> int:
    return (FAN_OUT ** levels - 1) // (FAN_OUT - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes number ``index`` of a depth (0 is the root) lie in a block of ``levels`` levels."""
    at = np.zeros_like(index)
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        depth, levels = depth - upper, levels - upper
        part, index = np.divmod(index, FAN_OUT ** depth)
        at += nodes_in(upper) + part * nodes_in(levels)
    return at


def levels_for(leaves: int) -> int:
    """How many levels reduce so many leaves to one node, within a block."""
    levels = 1
    while levels < LEVELS and FAN_OUT ** (levels - 1) < leaves:
        levels += 1
    return levels


def build_block(leaves: Sequence[bytes], levels: int) -> bytes:
    """All nodes above the leaves, in van Emde Boas order; places without a node stay zero."""
    block = np.zeros((nodes_in(levels), DIGEST), np.uint8)
    row = b"".join(leaves)
    for depth in reversed(range(levels)):
        count = len(row) // DIGEST
        block[address(levels, depth, np.arange(count))] = np.frombuffer(row, np.uint8).reshape(count, DIGEST)
        run = FAN_OUT * DIGEST
        row = b"".join(sha256(row[at:at + run].hex().encode()).digest() for at in range(0, len(row), run))
    return block.tobytes()


@dataclass
class Step:
    """The hex digests left and right of a node, and the step above; ``siblings`` holds all digests up to the root."""

    left: str
    right: str
    above: Step | None
    siblings: str

    def __iter__(self) -> Iterator[Step]:
        step: Step | None = self
        while step:
            yield step
            step = step.above


def _step(left: str, right: str, above: Step | None) -> Step:
    return Step(left, right, above, left + right + (above.siblings if above else ""))


def block_paths(block: bytes, leaves: int, levels: int, above: Step | None) -> list[Step | None]:
    """Each leaf's path, continued by the path ``above`` the block's root."""
    nodes = np.frombuffer(block, np.uint8).reshape(-1, DIGEST)
    paths = [above]
    for depth in range(1, levels):
        count = -(-leaves // FAN_OUT ** (levels - 1 - depth))
        text, width = nodes[address(levels, depth, np.arange(count))].tobytes().hex(), 2 * DIGEST
        paths = [_step(text[i // FAN_OUT * FAN_OUT * width:i * width],
                       text[(i + 1) * width:(i // FAN_OUT + 1) * FAN_OUT * width], paths[i // FAN_OUT])
                 for i in range(count)]
    return paths


def fold(leaf: str, path: Step | None) -> str:
    """The root that a leaf leads to along its path."""
    for step in path or ():
        leaf = sha256((step.left + leaf + step.right).encode()).hexdigest()
    return leaf


# --------------------------------------------------------------- whole trees

BLOCKS = "tree string, block long, size long, leaves int, levels int, nodes binary, root binary"
PATHS = "tree string, block long, lefts array<string>, rights array<string>"


def _build(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("place")
    tree, place, size = rows["tree"][0], rows["place"][0].as_py(), rows["size"][0].as_py()
    # Only a tree's last block may stop early; others have all levels, even with few leaves.
    levels = levels_for(size) if size <= BLOCK_LEAVES else LEVELS
    nodes = build_block(rows["digest"].to_pylist(), levels)
    return pa.table({"tree": [tree.as_py()], "block": [place // BLOCK_LEAVES], "size": [size],
                     "leaves": pa.array([len(rows)], pa.int32()), "levels": pa.array([levels], pa.int32()),
                     "nodes": pa.array([nodes], pa.binary()), "root": pa.array([nodes[:DIGEST]], pa.binary())})


def grow(leaves: DataFrame) -> list[DataFrame]:
    """Layers of blocks over the leaves (tree, place, size, digest) of many trees, lowest first."""
    layers = []
    while True:
        block = F.floor(F.col("place") / BLOCK_LEAVES)
        layers.append(written(leaves.groupBy("tree", block.alias("block")).applyInArrow(_build, BLOCKS), "merkle-blocks"))
        more = layers[-1].filter(F.col("size") > BLOCK_LEAVES)
        if more.isEmpty():
            return layers
        leaves = more.select("tree", F.col("block").alias("place"),
                             F.ceil(F.col("size") / BLOCK_LEAVES).alias("size"), F.col("root").alias("digest"))


def roots(layers: Sequence[DataFrame]) -> DataFrame:
    """(tree, root): what remains of each tree."""
    last = [layer.filter(F.col("size") <= BLOCK_LEAVES).select("tree", "root") for layer in layers]
    for other in last[1:]:
        last[0] = last[0].unionByName(other)
    return last[0]


def _above(path: pa.Table) -> Step | None:
    step = None
    for left, right in zip(reversed(path["lefts"][0].as_py()), reversed(path["rights"][0].as_py())):
        step = _step(left, right, step)
    return step


def _descend(block: pa.Table) -> pa.Table:
    """The path of each leaf of one block, which is the root of a block below."""
    paths = block_paths(block["nodes"][0].as_py(), block["leaves"][0].as_py(), block["levels"][0].as_py(), _above(block))
    first = block["block"][0].as_py() * BLOCK_LEAVES
    texts = pa.list_(pa.string())
    return pa.table({"tree": [block["tree"][0].as_py()] * len(paths), "block": np.arange(first, first + len(paths)),
                     "lefts": pa.array([[s.left for s in p or ()] for p in paths], texts),
                     "rights": pa.array([[s.right for s in p or ()] for p in paths], texts)})


def block_ends(layers: Sequence[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest blocks with the path over each one's root; ``above`` has the path over each tree's root."""
    upper = None
    for k in reversed(range(len(layers))):
        tops = layers[k].filter(F.col("size") <= BLOCK_LEAVES).select("tree", "block")
        paths = tops.join(above, "tree").select("tree", "block", "lefts", "rights")
        paths = paths.unionByName(upper) if upper is not None else paths
        ends = layers[k].join(paths, ["tree", "block"])
        if k:
            upper = written(ends.groupBy("tree", "block").applyInArrow(_descend, PATHS), "merkle-paths")
    return ends


# ------------------------------------------------------------------ manifest

def leaf_hash(row: dict[str, Column]) -> Column:
    """Hash of values written as length and text, so that no two rows share an input; null is a dash."""
    texts = [value.cast("string") for value in row.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _prove(rows: pa.Table, block: pa.Table) -> pa.Table:
    if not len(rows) or not len(block):
        return PROOF_TABLE.empty_table()
    rows = rows.sort_by("place")
    paths = block_paths(block["nodes"][0].as_py(), block["leaves"][0].as_py(), block["levels"][0].as_py(), _above(block))
    found = rows["found"].to_pylist()
    return pa.table({
        "doc_id": rows["doc_id"], "leaf": [d.hex() for d in rows["digest"].to_pylist()],
        "subroot": [block["subroot"][0].as_py()] * len(rows), "root": [block["top"][0].as_py()] * len(rows),
        "proof_sha256": [sha256(p.siblings.encode() if p else b"").hexdigest() for p in paths],
        "folded_root": [fold(d.hex(), p) for d, p in zip(found, paths)]}, PROOF_TABLE)


PROOFS = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
PROOF_TABLE = pa.schema([("doc_id", pa.int64())] + [(c.split()[0], pa.string()) for c in PROOFS.split(", ")[1:]])


def prove(docs: DataFrame, found_text: Column | None = None) -> DataFrame:
    """Every row's leaf, proof and roots, and the root that ``found_text`` in place of the text leads to.

    Returns (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified).
    ``docs`` holds ``COLUMNS``; others are ignored. ``verified`` tells whether the
    text found later is the one in the manifest; without ``found_text`` it is
    checked as it stands. Nulls in any column are values of their own; rows without
    source form one tree, the first. Rows without id come first, equal ids are
    ordered by leaf, repeated rows are leaves of their own. An empty table has no
    root and gives no rows.
    """
    row = {c: F.col(c) for c in COLUMNS}
    leaf = leaf_hash(row)
    found = leaf if found_text is None else F.when(found_text.eqNullSafe(F.col("text")), leaf).otherwise(
        leaf_hash(row | {"text": found_text}))
    # The mark before each name puts null in front and keeps the order of names.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    hashed = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), tree.alias("tree"),
                                 F.unhex(leaf).alias("digest"), F.unhex(found).alias("found")), "merkle-leaves")
    rows = with_places(hashed, "tree", ["doc_id", "digest"], "merkle-order").withColumnRenamed("rows", "size")
    layers = grow(rows.select("tree", "place", "size", "digest"))

    tops = written(roots(layers), "merkle-roots")
    sources = with_places(tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest")),
                          "tree", ["name"], "merkle-sources").withColumnRenamed("rows", "size")
    upper = grow(sources.select("tree", "place", "size", "digest"))
    none = F.array().cast("array<string>")
    start = roots(upper).select("tree", none.alias("lefts"), none.alias("rights"))
    ends = written(block_ends(upper, start).groupBy("tree", "block").applyInArrow(_descend, PATHS), "merkle-paths")
    above = sources.join(ends.select(F.col("block").alias("place"), "lefts", "rights"), "place").select(
        F.col("name").alias("tree"), "lefts", "rights")

    top = roots(upper).select(F.lower(F.hex("root"))).first()
    named = tops.select("tree", F.lower(F.hex("root")).alias("subroot"), F.lit(top[0] if top else None).alias("top"))
    blocks = block_ends(layers, above).join(named, "tree")
    keyed = rows.withColumn("block", F.floor(F.col("place") / BLOCK_LEAVES))
    proofs = keyed.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(_prove, PROOFS)
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs for all documents, checked against copies of which half have lost their line breaks."""
    even = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    found = F.when(even, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return prove(read_table(spark, folder, "documents"), found)
