"""Language identification word by word with a linear-chain conditional random field.

Every word gets evidence for each language from its affixes, its letter trigrams and
a lexicon entry for the whole word, all hashed into one weight table. Learned
transitions say how rarely a text changes language from one word to the next. The
forward-backward algorithm combines both into each word's language probabilities,
so that a foreign phrase stands out while a lone ambiguous word follows its
neighbours. A document's language is the one with the highest mean over its words.

Training texts are in one language each. They are cut into runs of random length
and shuffled, which makes code-switched text with known labels.

All documents of a batch form one long chain that starts afresh at each document.
The chain is cut into equal stretches, which advance side by side in numpy for
every possible state at their start; joining the stretches afterwards makes the
result exact. Long chains are worked through in sections, the smaller the more languages
there are, so memory grows with the words of a batch times the languages, not their square.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.common import sampled
from emporium.sources.tables import read_table

DOCS_PER_LANGUAGE = 400  # whole texts that the model is fitted on
BYTES_PER_LANGUAGE = 8_000_000
TABLE_BITS = 17
STRETCH = 128
BATCH_BYTES = 2_000_000
SECTION_CELLS = 1 << 24  # numbers that a step of the work may hold at once
UNKNOWN = "und"

# Letters in lower case; everything but ASCII letters and bytes of other characters is a break.
_FOLD = np.array([b if 97 <= b < 123 or b >= 128 else b + 32 if 65 <= b < 91 else 32 for b in range(256)], np.uint8)


def _hash(values: np.ndarray, kind: int) -> np.ndarray:
    mixed = (values.astype(np.uint64) + np.uint64(kind << 40)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


@dataclass
class Words:
    """The words of some texts: hashed features, and which text each word is in."""

    grams: np.ndarray  # a trigram for each letter
    first: np.ndarray  # each word's first letter in ``grams``
    sizes: np.ndarray
    others: np.ndarray  # prefix, suffix and lexicon entry of each word
    text: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Words:
        b = _FOLD[np.frombuffer(b" " + b"  ".join(texts) + b"   ", np.uint8)].astype(np.int64)
        inside = b != 32
        letters = np.flatnonzero(inside)
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        sizes = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1 - starts
        first = np.cumsum(sizes) - sizes
        grams = _hash(b[letters - 1] << 16 | b[letters] << 8 | b[letters + 1], 1)
        last = starts + sizes - 1
        prefix = _hash(b[starts] << 16 | b[starts + 1] << 8 | b[np.minimum(starts + 2, last + 1)], 2)
        suffix = _hash(b[np.maximum(last - 2, starts - 1)] << 16 | b[last - 1] << 8 | b[last], 3)
        place = np.arange(len(letters)) - np.repeat(first, sizes)
        powers = np.cumprod(np.full(int(sizes.max(initial=1)), 1_000_003, np.uint64))
        spelled = (np.add.reduceat(b[letters].astype(np.uint64) * powers[place], first) if len(first)
                   else np.zeros(0, np.uint64))
        ends = np.cumsum([len(t) + 2 for t in texts]) if texts else np.zeros(0)
        return cls(grams, first, sizes, np.stack([prefix, suffix, _hash(spelled, 4)]),
                   np.searchsorted(ends, starts - 1, side="right"))


@dataclass
class Chain:
    """The fitted model: evidence per feature and language, and log transition weights."""

    langs: list[str]
    table: np.ndarray
    moves: np.ndarray

    def evidence(self, words: Words) -> np.ndarray:
        if not len(words.first):
            return np.zeros((0, len(self.langs)), np.float32)
        found = np.empty((len(words.first), len(self.langs)), np.float32)
        letters = max(1, SECTION_CELLS // len(self.langs))
        cuts = np.unique(np.append(np.searchsorted(words.first, np.arange(0, len(words.grams), letters)), len(found)))
        for start, stop in zip(cuts, cuts[1:]):
            at = words.first[start]
            end = words.first[stop] if stop < len(found) else len(words.grams)
            found[start:stop] = np.add.reduceat(self.table[words.grams[at:end]], words.first[start:stop] - at, axis=0)
        found /= words.sizes[:, None].astype(np.float32)
        for entries in words.others:
            found += self.table[entries]
        return found

    def probabilities(self, words: Words, count_moves: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """For each word the probability of each language; on request the expected moves between them."""
        return forward_backward(self.evidence(words), self.moves, np.diff(words.text, prepend=-1) != 0, count_moves)


def _sweep(here: np.ndarray, resets: np.ndarray, move: np.ndarray) -> np.ndarray:
    """State weights after each step of a chain: moved from the step before, times the evidence ``here``.

    Where ``resets`` is true, all states are equally near.
    """
    n, k = here.shape
    section = max(1, SECTION_CELLS // (k * k * STRETCH)) * STRETCH
    found, start = np.empty((n, k), np.float32), np.full(k, 1 / k, np.float32)
    for at in range(0, n, section):
        part = slice(at, at + section)
        found[part] = _sweep_section(here[part], resets[part], move, start)
        start = found[min(n, at + section) - 1]
    return found


def _sweep_section(here: np.ndarray, resets: np.ndarray, move: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The same for a section that follows on the state weights ``start``.

    Each stretch is swept from every possible start at once, then the starts are
    filled in from one stretch to the next.
    """
    n, k = here.shape
    stretches = max(1, -(-n // STRETCH))
    padded = np.ones((stretches * STRETCH, k), np.float32)
    padded[:n] = here
    flags = np.zeros(len(padded), bool)
    flags[:n] = resets
    by_step = np.ascontiguousarray(padded.reshape(stretches, STRETCH, k).swapaxes(0, 1))
    out = np.empty((STRETCH, k, stretches, k), np.float32)  # the second axis is the state at the stretch's start
    state = np.repeat(np.eye(k, dtype=np.float32)[:, None], stretches, axis=1)
    for t, fresh in enumerate(flags.reshape(stretches, STRETCH).T):
        moved = (state.reshape(-1, k) @ move).reshape(state.shape)
        if fresh.any():
            moved[:, fresh] = state[:, fresh].sum(axis=2, keepdims=True)
        state = np.multiply(moved, by_step[t], out=out[t])
        if t % 4 == 3:  # before the weights get too small for a float
            state *= (1 / state.sum(axis=(0, 2)))[:, None]
    starts = np.empty((stretches, k), np.float32)
    for s, product in enumerate(np.ascontiguousarray(state.swapaxes(0, 1))):
        starts[s] = start
        start = start @ product
        start /= start.sum()
    found = sum(out[:, i] * starts[:, i, None] for i in range(k)).swapaxes(0, 1).reshape(-1, k)[:n]
    return found / _row_sums(found)


def _row_sums(x: np.ndarray) -> np.ndarray:
    return x @ np.ones((x.shape[1], 1), x.dtype)


def forward_backward(evidence: np.ndarray, moves: np.ndarray, begins: np.ndarray,
                     count_moves: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Marginals of a chain that forgets its state wherever ``begins`` is true; on request also its expected moves."""
    n, k = evidence.shape
    if not n:
        return np.zeros((0, k), np.float32), np.zeros((k, k))
    move = np.exp(moves - moves.max()).astype(np.float32)
    highest = evidence[:, 0].copy()
    for j in range(1, k):
        np.maximum(highest, evidence[:, j], out=highest)
    here = np.maximum(np.exp((evidence - highest[:, None]).astype(np.float32)), np.float32(1e-7))
    ahead = _sweep(here, begins, move)
    behind = _sweep(here[::-1], np.append(begins[1:], True)[::-1], np.ascontiguousarray(move.T))[::-1]
    single = ahead * behind / here
    single /= _row_sums(single)
    if not count_moves:
        return single, None
    on = np.flatnonzero(~begins[1:]) + 1
    weight = np.einsum("ti,ij,tj->t", ahead[on - 1], move, behind[on])
    return single, (ahead[on - 1] / weight[:, None]).T @ behind[on] * move


def _switched(texts: list[bytes], labels: np.ndarray, rng: np.random.Generator) -> tuple[list[bytes], list[np.ndarray]]:
    """Code-switched texts made of runs of 3 to 60 words, and the label of each of their words."""
    runs = []
    for text, label in zip(texts, labels):
        words = bytes(_FOLD[np.frombuffer(text, np.uint8)]).split()
        at = 0
        while at < len(words):
            end = at + int(rng.integers(3, 61))
            runs.append((b" ".join(words[at:end]), np.full(len(words[at:end]), label)))
            at = end
    runs = [runs[i] for i in rng.permutation(len(runs))]
    mixed = [runs[i:i + 6] for i in range(0, len(runs), 6)]
    return [b" ".join(r[0] for r in m) for m in mixed], [np.concatenate([r[1] for r in m]) for m in mixed]


def fit(texts: list[bytes], langs: list[str], rounds: int = 4, rate: float = 0.1) -> Chain:
    """Maximise the likelihood of the word labels by adaptive gradient steps."""
    names = sorted(set(langs))
    k = len(names)
    chain = Chain(names, np.zeros((1 << TABLE_BITS, k), np.float32), np.zeros((k, k), np.float32))
    if k < 2:
        return chain
    rng = np.random.default_rng(5)
    mixed, labels = _switched(texts, np.array([names.index(x) for x in langs]), rng)
    seen_table, seen_moves = np.full_like(chain.table, 1e-6), np.full_like(chain.moves, 1e-6)
    for _ in range(rounds):
        order = rng.permutation(len(mixed))
        for part in np.array_split(order, max(1, len(order) // 60)):
            words = Words.of([mixed[i] for i in part])
            truth = np.concatenate([labels[i] for i in part])
            single, expected = chain.probabilities(words, count_moves=True)
            miss = np.eye(k, dtype=np.float32)[truth] - single
            per_letter = np.repeat(miss / words.sizes[:, None], words.sizes, axis=0)
            step = np.stack([np.bincount(words.grams, per_letter[:, j], 1 << TABLE_BITS)
                             + sum(np.bincount(o, miss[:, j], 1 << TABLE_BITS) for o in words.others)
                             for j in range(k)], axis=1)
            follows = np.flatnonzero(np.diff(words.text) == 0) + 1
            moved = np.bincount(truth[follows - 1] * k + truth[follows], minlength=k * k).reshape(k, k)
            moved = moved - expected
            for weights, seen, g in ((chain.table, seen_table, step / len(truth)),
                                     (chain.moves, seen_moves, moved / len(truth))):
                seen += g ** 2
                weights += (rate * g / np.sqrt(seen)).astype(np.float32)
    return chain


def _batches(texts: list[bytes]) -> Iterator[list[bytes]]:
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def predict(chain: Chain, texts: list[bytes]) -> tuple[list[str], list[float]]:
    """Language and score of each text; ``und`` and 0 for texts without a letter, or if no language was learned."""
    if not chain.langs:
        return [UNKNOWN] * len(texts), [0.0] * len(texts)
    langs, scores = [], []
    for batch in _batches(texts):
        words = Words.of(batch)
        single = chain.probabilities(words)[0]
        counts = np.bincount(words.text, minlength=len(batch))
        shares = np.stack([np.bincount(words.text, single[:, j], len(batch)) for j in range(len(chain.langs))], axis=1)
        for text, n, share in zip(batch, counts, shares):
            if n and (not text.isascii() and not any(map(str.isalpha, text.decode()))):
                n = 0
            best = int(share.argmax()) if n and len(share) else -1
            langs.append(chain.langs[best] if best >= 0 else UNKNOWN)
            scores.append(min(1.0, float(share[best] / n)) if best >= 0 else 0.0)
    return langs, scores


def train(docs: DataFrame, per_language: int = DOCS_PER_LANGUAGE) -> Chain:
    """Fit on up to ``per_language`` whole texts of each language, chosen by the hash of their id.

    Of these, a language's texts count until they have ``BYTES_PER_LANGUAGE``; the first always does.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = sampled(known.select("doc_id", "lang", F.col("text").cast("binary").alias("text")), "doc_id",
                     per_language, "lang")
    earlier = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "text").rowsBetween(
        Window.unboundedPreceding, -1)
    size = F.coalesce(F.sum(F.octet_length("text")).over(earlier), F.lit(0))
    rows = (chosen.withColumn("before", size).filter(F.col("before") < BYTES_PER_LANGUAGE)
            .orderBy("doc_id", "lang", "text").select("lang", "text").toArrow())
    return fit(rows["text"].to_pylist(), rows["lang"].to_pylist())


def language_of(text: Column, chain: Chain) -> Column:
    """A struct (lang, score) for each text."""
    model = SparkSession.getActiveSession().sparkContext.broadcast(chain)

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        langs, scores = predict(model.value, [t or b"" for t in texts.to_pylist()])
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang", "score"])

    return identify(text.cast("binary"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them, by checksum of the id, is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    chain = train(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), chain).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
