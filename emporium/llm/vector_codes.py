"""Compression of vectors to a few bytes: each part becomes the number of its nearest codebook entry.

A vector is cut into equal parts, and every part position has a codebook of its
own. The codebooks start from the vectors with the smallest ids and are improved
by moving each entry to the mean of the parts assigned to it.

The nearest entry is found by Orchard's search. Every entry has a list of the
others by distance. The search walks down the list of the best entry so far; as
soon as it meets a better one, it goes on with that one's list. Entries already
met are marked and skipped. It ends at an entry that is more than twice as far from
the best one as that is from the vector: by the triangle inequality, nothing
further down can be nearer. All vectors of a batch take their steps together.

Components are whole numbers, so sums and distances are exact and don't depend
on how rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.common import of_one_length, whole_numbers, written
from emporium.sources.tables import read_table

SCALE = 256
LARGEST = 2 ** 27  # of a scaled component, so that squared distances fit 64 bits


def nearest_entries(x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``x`` the nearest row of ``book`` and its squared distance; ties go to the lower number."""
    apart = ((book[:, None] - book[None]) ** 2).sum(axis=2)
    lists = np.argsort(apart, axis=1, kind="stable")
    best = np.zeros(len(x), np.int64)
    reach = ((x - book[0]) ** 2).sum(axis=1)
    met = np.zeros((len(x), len(book)), bool)
    met[:, 0] = True
    place = np.zeros(len(x), np.int64)
    active = np.arange(len(x))
    while len(active):
        entry = lists[best[active], place[active]]
        place[active] += 1
        near = apart[best[active], entry] <= 4 * reach[active]
        new = near & ~met[active, entry]
        rows, tried = active[new], entry[new]
        met[rows, tried] = True
        distance = ((x[rows] - book[tried]) ** 2).sum(axis=1)
        better = (distance < reach[rows]) | ((distance == reach[rows]) & (tried < best[rows]))
        rows, tried = rows[better], tried[better]
        best[rows], reach[rows], place[rows] = tried, distance[better], 0
        active = active[near & (place[active] < len(book))]
    return best, reach


@dataclass
class Codebooks:
    """Entries by part position, entry and place within the part."""

    entries: np.ndarray

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers and squared distances, by vector and part."""
        parts = x.reshape(len(x), len(self.entries), -1)
        found = [nearest_entries(parts[:, p], book) for p, book in enumerate(self.entries)]
        return np.column_stack([f[0] for f in found]), np.column_stack([f[1] for f in found])

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The vectors that codes stand for."""
        return np.concatenate([book[codes[:, p]] for p, book in enumerate(self.entries)], axis=1)

    def digest(self) -> str:
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _improved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry at the mean of its parts, rounded down; entries without parts stay."""
    model = vectors.sparkSession.sparkContext.broadcast(books)
    parts, size, width = books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * size, width + 1), np.int64)
        for batch in batches:
            x = _matrix(batch["vector"])
            places = (model.value.encode(x)[0] + np.arange(parts) * size).ravel()
            order = np.argsort(places, kind="stable")
            found, first = np.unique(places[order], return_index=True)
            values = np.column_stack([x.reshape(-1, width), np.ones(len(places), np.int64)])
            total[found] += np.add.reduceat(values[order], first)
        used = np.flatnonzero(total[:, -1])
        yield pa.record_batch({"place": used, "sums": pa.array(list(total[used]), pa.list_(pa.int64()))})

    partial = vectors.select("vector").mapInArrow(sums, "place long, sums array<long>")
    columns = [F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(width + 1)]
    entries = books.entries.copy().reshape(-1, width)
    for place, *values, count in partial.groupBy("place").agg(*columns).collect():  # one row an entry
        entries[place] = [value // count for value in values]
    return Codebooks(entries.reshape(books.entries.shape))


def learn(vectors: DataFrame, parts: int, size: int, rounds: int) -> Codebooks | None:
    """Codebooks for (vec_id, vector) rows of whole numbers; None without any row."""
    first = vectors.orderBy("vec_id", "vector").limit(size).select("vector").toArrow()["vector"].combine_chunks()
    if not len(first):
        return None
    books = Codebooks(np.ascontiguousarray(_matrix(first).reshape(len(first), parts, -1).transpose(1, 0, 2)))
    for _ in range(rounds):
        books = _improved(vectors, books)
    return books


def compress(vectors: DataFrame, parts: int = 16, size: int = 64, rounds: int = 2) -> tuple[DataFrame, Codebooks | None]:
    """(vec_id, label, code, error) for every usable vector, and the codebooks to decode them.

    ``vectors`` holds vec_id, embedding and label. ``code`` has two hex digits a
    part, ``error`` is the squared distance to what the code stands for, in units
    of 1/256. Left out are vectors that are null or hold null or non-finite
    components, and those whose length differs from the most common one. A length
    that ``parts`` does not divide is filled up with zeros. Components beyond
    524,288 count as that. Repeated rows stay and count each; an empty table gives none.
    """
    if not 0 < size <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    rows = vectors.select("vec_id", "label", whole_numbers(F.col("embedding"), SCALE, LARGEST).alias("vector"))
    rows = of_one_length(written(rows.filter("vector is not null"), "codes-vectors"), "vector")
    missing = F.pmod(-F.size("vector"), F.lit(parts))
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0), missing)))
    books = learn(rows, parts, size, rounds)
    model = vectors.sparkSession.sparkContext.broadcast(books)

    @F.arrow_udf("struct<code: string, error: long>")
    def encoded(vector: pa.Array) -> pa.Array:
        codes, errors = model.value.encode(_matrix(vector))
        text = codes.astype(np.uint8).tobytes().hex()
        width = 2 * codes.shape[1]
        return pa.StructArray.from_arrays([pa.array([text[i:i + width] for i in range(0, len(text), width)], pa.string()),
                                           pa.array(errors.sum(axis=1))], ["code", "error"])

    return rows.select("vec_id", "label", encoded("vector").alias("_")).select("vec_id", "label", "_.*"), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with the error of each and of all with its label."""
    codes, books = compress(read_table(spark, folder, "embeddings"))
    codes = written(codes, "codes-encoded")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest() if books else None).alias("codebooks_sha256"))
