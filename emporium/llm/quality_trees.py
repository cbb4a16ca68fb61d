"""Quality classifier: histogram gradient-boosted trees over document statistics.

The statistics describe form, not content: word lengths, repetition, capitals,
symbols, digits. Training bins each of them once and grows every tree level by
level from gradient histograms. A trained tree is complete, so it is three flat
arrays without pointers: node k has the children 2k + 1 and 2k + 2. A batch of
documents descends all trees together in a few numpy gathers.

Labels may cover any share of the corpus; the trees are fitted on a bounded sample
of them and every document is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.common import sampled
from emporium.sources.tables import read_table

MAX_TRAINING_DOCS = 20_000
KEEP_FROM = 0.3  # the least score of a document that is kept

STATISTICS = ("log_words", "word_length", "distinct_words", "repeated_neighbours", "distinct_lines", "lines_per_word",
              "capitals", "digits", "symbols", "exclamations", "sentence_marks", "bars", "non_ascii", "short_words")
_LETTERS = np.r_[65:91, 97:123, 128:256]
_SYMBOLS = np.frombuffer(b"#*$%&<>@^~=+\\/_{}[]", np.uint8)
_SENTENCE = np.frombuffer(b".,;:?", np.uint8)


def document_statistics(text: bytes) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for a UTF-8 text; all zero if it has no words."""
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n, size = len(words), len(text)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    letters = max(1, int(counts[_LETTERS].sum()))
    lines = [x for x in text.split(b"\n") if x.strip()]
    lengths = np.fromiter(map(len, words), np.int64, n)
    return (float(np.log1p(n)), float(lengths.mean()), len(set(words)) / n ** 0.9,
            sum(map(bytes.__eq__, words, words[1:])) / n, len(set(lines)) / len(lines), len(lines) / n,
            counts[65:91].sum() / letters, counts[48:58].sum() / size, counts[_SYMBOLS].sum() / n, counts[33] / n,
            counts[_SENTENCE].sum() / n, counts[124] / n, counts[128:].sum() / size, float((lengths < 4).mean()))


def statistics_table(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; null counts as empty."""
    rows = [document_statistics(t.as_py() or b"") for t in texts]
    return np.array(rows, np.float32).reshape(-1, len(STATISTICS))


@dataclass
class Trees:
    """Boosted trees of one depth: split feature and threshold per inner node, value per leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), np.int64)
        rows = np.arange(len(x))[:, None]
        while len(trees) and node.size and node[0, 0] < self.feature.shape[1]:
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        total = self.start + self.value[trees, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.15,
        penalty: float = 2.0) -> Trees:
    """Fit to labels 0 and 1 by logistic loss. Without rows every score is one half."""
    start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    inner, leaves = 2 ** depth - 1, 2 ** depth
    if not len(y):
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)), start)
    dims = x.shape[1]
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).astype(x.dtype).T
    binned = np.stack([np.searchsorted(edges[j], x[:, j]) for j in range(dims)], axis=1)
    cell = binned + np.arange(dims) * bins
    features, thresholds, values = [], [], []
    total = np.full(len(y), start)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, curvature = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)  # place within the level
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            here = 2 ** level
            at = (node[:, None] * dims * bins + cell).ravel()
            shape = (here, dims, bins)
            g = np.bincount(at, np.repeat(gradient, dims), here * dims * bins).reshape(shape).cumsum(axis=2)
            h = np.bincount(at, np.repeat(curvature, dims), here * dims * bins).reshape(shape).cumsum(axis=2)
            all_g, all_h = g[:, :1, -1:], h[:, :1, -1:]
            gain = (g ** 2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g ** 2 / (all_h + penalty))
            best = gain[:, :, :-1].reshape(here, -1).argmax(axis=1)
            split, edge = np.divmod(best, bins - 1)
            feature[here - 1:2 * here - 1] = split
            threshold[here - 1:2 * here - 1] = edges[split, edge]
            node = 2 * node + (binned[np.arange(len(y)), split[node]] > edge[node])
        value = rate * np.bincount(node, gradient, leaves) / (np.bincount(node, curvature, leaves) + penalty)
        total += value[node]
        features.append(feature)
        thresholds.append(threshold)
        values.append(value)
    return Trees(np.array(features), np.array(thresholds), np.array(values), start)


def statistics_of(text: Column) -> Column:
    """The statistics of each text as an array."""
    @F.arrow_udf("array<float>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array(list(statistics_table(texts)), pa.list_(pa.float32()))

    return measure(text.cast("binary"))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_docs: int = MAX_TRAINING_DOCS) -> Trees:
    """Fit on at most ``max_docs`` labelled documents, chosen by the hash of their id.

    ``labels`` holds doc_id and ``label`` (0 or 1); rows where either is null
    are left out. Only the chosen documents' statistics reach the Spark driver,
    one row per id: of rows that repeat an id, the one with the smallest label and statistics.
    """
    chosen = sampled(labels.select("doc_id", F.col(label).cast("double").alias("label")).dropna(), "doc_id", max_docs)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", F.struct("label", statistics_of(F.col("text")).alias("x")).alias("row"))
            .groupBy("doc_id").agg(F.min("row").alias("row")).orderBy("doc_id").select("row.*").toArrow())
    x = np.array(rows["x"].to_pylist(), np.float32).reshape(-1, len(STATISTICS))
    return fit(x, rows["label"].to_numpy())


def scored(text: Column, trees: Trees) -> Column:
    """The score of each text, from 0 to 1. Null and empty texts are scored as texts without words."""
    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(trees.score(statistics_table(texts)))

    return score_texts(text.cast("binary"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least ``KEEP_FROM``, with their own columns."""
    return docs.filter(scored(F.col("text"), train(docs, labels)) >= KEEP_FROM)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; a fifth of them, by checksum of the id, is held out of training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    trees = train(docs, labels.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), scored(F.col("text"), trees).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int")))
