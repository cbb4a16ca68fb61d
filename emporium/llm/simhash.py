"""Near duplicates by SimHash and covering locality-sensitive hashing.

A document's fingerprint has a bit set where over half the hashes of its word
shingles have it set. Near copies differ in few bits.

To find all fingerprints within r bits of each other, each bit position gets a
non-zero vector of r + 1 bits. Every non-zero vector v then makes one table: its
mask keeps the positions whose vector has an odd number of ones in common with
v. Any r positions leave some v orthogonal to all their vectors, so two
fingerprints that differ in r bits agree under that mask: every pair within the
radius meets in some table, not just most.

Within a bucket no pairs are formed. Two fingerprints are within r bits exactly
if some value is within r / 2 bits of both. So each one names the values around
it, and all that name the same value are linked to the smallest of them.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.common import written
from emporium.sources.tables import read_table

BITS = 64
HASH_SEED = 42
# For each value of each of a hash's eight bytes, which bits it sets.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
BYTE_PLACES = np.arange(8) * 256


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash over all shingles of a UTF-8 text, repeats included; 0 without words.

    A to Z count as lower case. A text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(blanks + 1).tolist()]
    ends = [*blanks[shingle_words - 1:].tolist(), len(joined)]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], dtype="<u8")
    values = hashes.view(np.uint8).reshape(-1, 8) + BYTE_PLACES
    counts = np.bincount(values.ravel(), minlength=8 * 256).reshape(8, 256) @ BYTE_BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints_of(shingle_words: int) -> Callable[[Column], Column]:
    """A function from a text column to its fingerprints as signed 64-bit numbers."""
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words)
                          for t in texts], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    return lambda text: simhash(text.cast("binary"))


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one hides any ``radius`` positions."""
    vectors = range(1, 2 ** (radius + 1))
    return [sum(1 << i for i in range(BITS) if (vectors[i % len(vectors)] & v).bit_count() % 2) for v in vectors]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Edges (a, b), a > b, that join all distinct ``fp`` within ``radius`` bits into the same components."""
    if radius < 0 or radius % 2:
        raise ValueError("the radius must be an even number of bits")
    masks = covering_masks(radius)
    tables = F.explode(F.array(*[F.struct(F.lit(k).alias("t"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("bucket"))
                                 for k, m in enumerate(masks)]))
    placed = fingerprints.select("fp", tables.alias("_")).select("fp", "_.*")
    shared = placed.groupBy("t", "bucket").count().filter("count > 1").select("t", "bucket")
    # In a bucket, differing bits are among those that the table's mask hides.
    hidden = [[i for i in range(BITS) if not m >> i & 1] for m in masks]
    around = F.array(*[F.array(*[F.lit(_signed(sum(1 << i for i in flips))) for k in range(radius // 2 + 1)
                                 for flips in combinations(free, k)]) for free in hidden])
    near = (placed.join(shared, ["t", "bucket"])
            .select("fp", "t", F.explode(F.get(around, F.col("t"))).alias("flip"))
            .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("value")).distinct())
    # At most as many fingerprints name a value as there are values around it, so these groups are small.
    least = F.min("fp").over(Window.partitionBy("value"))
    return near.select(F.col("fp").alias("a"), least.alias("b")).filter("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b), a > b; the root is the component's smallest node.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest one, then its smaller ones. The number of
    rounds grows with the logarithm of the component size.
    """
    edges = written(edges, "simhash-edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("_"))
            .select("_.*").filter("a > b").distinct())
        edges = written(small, "simhash-edges")
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before or not state[0]:
            break
        before = state
    roots = edges.select("b").distinct()
    return edges.toDF("node", "root").union(roots.select("b", "b"))


def group_near_copies(prints: DataFrame, radius: int) -> DataFrame:
    """Add ``component_id`` to rows of (id, fp, ...): the smallest id among all rows reachable over links.

    Exact copies share a fingerprint and are one node, however many they are.
    """
    nodes = written(prints.groupBy("fp").agg(F.min("id").alias("least_id")), "simhash-nodes")
    roots = components(links(nodes.select("fp"), radius)).withColumnRenamed("node", "fp")
    linked = nodes.join(roots, "fp")
    ids = linked.groupBy("root").agg(F.min("least_id").alias("root_id"))
    named = linked.join(ids, "root").select("fp", "root_id")
    all_named = nodes.join(named, "fp", "left").select("fp", F.coalesce("root_id", "least_id").alias("component_id"))
    return prints.join(all_named, "fp")


def near_copies(docs: DataFrame, shingle_words: int = 3, radius: int = 2, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row.

    Texts without words, null included, have fingerprint 0 and are copies of
    each other. Repeated rows stay. A row without id counts for its group's
    links but never names it; a group of such rows has a null component.
    """
    prints = written(docs.select(F.col(f"`{doc_id}`").alias("id"),
                                 fingerprints_of(shingle_words)(F.col(f"`{text}`")).alias("fp")), "simhash-prints")
    return group_near_copies(prints, radius).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, radius: int = 2, text: str = "text",
                     doc_id: str = "doc_id") -> DataFrame:
    """One row of each group of near copies: the one with the smallest id, the first of equals."""
    held = written(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                               fingerprints_of(shingle_words)(F.col(f"`{text}`")).alias("fp"),
                               F.monotonically_increasing_id().alias("place")), "simhash-rows")
    # Rows are named by (id, place): ids may repeat or be missing, places are unique in the written table.
    name = F.struct(F.col(f"row.`{doc_id}`").isNull().alias("missing"), F.col(f"row.`{doc_id}`").alias("id"), "place")
    grouped = group_near_copies(held.select(name.alias("id"), "fp"), radius)
    firsts = grouped.filter("id = component_id").select("id.place")
    return held.join(firsts, "place", "left_semi").select("row.*")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents: shingles of three words, two bits apart at most."""
    return near_copies(read_table(spark, folder, "documents"))
