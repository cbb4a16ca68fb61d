"""Near copies, mixing and sharding against plain versions."""

import re
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from emporium.llm import shard_tree, simhash, source_mixing

DOCS = "doc_id long, text string, source string, fp string, place string"


def test_masks_cover_every_pair_of_positions():
    for radius in (2, 4):
        masks = simhash.covering_masks(radius)
        rng = np.random.default_rng(0)
        sets = combinations(range(64), 2) if radius == 2 else (rng.choice(64, 4, replace=False) for _ in range(3000))
        assert all(any(not any(m >> int(i) & 1 for i in s) for m in masks) for s in sets)


def test_groups_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    prints = [int(x) for x in rng.integers(0, 2 ** 63, 60)]
    for k in range(200):  # chains of values one to three bits apart
        flips = rng.choice(64, int(rng.integers(1, 4)), replace=False)
        prints.append(prints[int(rng.integers(len(prints)))] ^ sum(1 << int(b) for b in flips))
    prints += prints[:50]
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 2:
            a, b = sorted((find(i), find(j)))
            root[b] = a
    signed = [(i, p - 2 ** 64 if p >> 63 else p) for i, p in enumerate(prints)]
    got = simhash.group_near_copies(spark.createDataFrame(signed, "id long, fp long"), 2).collect()
    assert {r.id: r.component_id for r in got} == {i: find(i) for i in range(len(prints))}


def plain_fingerprint(text, shingle_words=3):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + shingle_words]).encode(), 42) for i in range(last)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_plain_counts(spark):
    rng = np.random.default_rng(14)
    words = ["A", "b", "Ä", "ß", "İ", "word", "WORD", "\N{GRINNING FACE}", "\u00a0", "\u3000x", "\x1c", "\x85"]
    texts = [None, "", " \t", *["".join(w + rng.choice([" ", "\n", "\t\x0b", "  "]) for w in rng.choice(words, int(n)))
                               for n in rng.integers(1, 40, 300)], "a b c " * 4000]
    docs = spark.createDataFrame([(i, t, "s", "", "") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r.fingerprint for r in simhash.near_copies(docs).collect()}
    assert got == {i: f"{plain_fingerprint(t):016x}" for i, t in enumerate(texts)}


def test_near_copies_of_odd_texts(spark):
    docs = spark.createDataFrame([(5, None, "a", "", ""), (3, " \n", "a", "", ""), (None, "", None, "", ""),
                                  (7, "One TWO", "b", "", ""), (9, "one two", "b", "", ""), (9, "one two", "b", "", "")], DOCS)
    got = sorted((r.doc_id or 0, r.fingerprint, r.component_id) for r in simhash.near_copies(docs).collect())
    assert [g[0] for g in got] == [0, 3, 5, 7, 9, 9] and [g[2] for g in got] == [3, 3, 3, 7, 7, 7]
    assert {g[1] for g in got[:3]} == {"0" * 16}
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 7]
    assert simhash.near_copies(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def uneven(spark):
    sizes = {"big": 3000, "mid": 600, "small": 150, None: 40}
    rows = [(k * 10_000 + i, "w " * (i % 7), s, "", "") for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    return spark.createDataFrame(rows, DOCS).cache()


def test_mix_repeats_small_sources_up_to_the_limit(uneven):
    mixed = source_mixing.mix(uneven, max_repeats=3.0)
    tokens = source_mixing.word_count(F.col("text")).alias("t")
    before = {r.source: r.n for r in uneven.select("source", tokens).groupBy("source").agg(F.sum("t").alias("n")).collect()}
    rows = mixed.select("row.source", "row.doc_id", "row.text", "weight", "mix_at").select("*", tokens)
    after = {r.source: (r.n, r.w) for r in rows.groupBy("source").agg(F.sum("t").alias("n"), F.max("weight").alias("w")).collect()}
    assert after["big"][0] == before["big"]
    assert abs(after[None][0] / before[None] - 3) < 0.05
    whole = sum(n for n, _ in after.values())
    assert all(abs(n - w * whole) <= 12 for n, w in after.values())
    assert mixed.select("row.doc_id").distinct().count() == uneven.count()
    early = rows.filter("mix_at < 0.5").groupBy("source").count().collect()
    assert {r.source for r in early} >= {"big"}


def test_every_tenth_of_the_mix_holds_each_source_at_its_share(uneven):
    rows = source_mixing.mix(uneven, max_repeats=3.0).select("row.source", "mix_at").toPandas()
    for _, at in rows.groupby("source", dropna=False).mix_at:
        parts = np.histogram(at, 10, (0, 1))[0]
        assert (abs(parts - len(at) / 10) <= 5 * (len(at) / 10) ** 0.5).all() and (parts > 0).all()


def test_pipeline_stores_documents_in_mixed_order(spark, uneven):
    rows = corpus_pipeline.source_mix(spark, uneven, "").select("doc_id", "source").toPandas()
    for part in np.array_split((rows.source == "big").to_numpy(), 10):
        assert abs(part.mean() - (rows.source == "big").mean()) < 0.1
    assert (rows.doc_id.diff() == 0).sum() < 5


def test_mix_reaches_entropy_within_a_budget(uneven):
    mixed = source_mixing.mix(uneven, target_entropy=0.9, token_budget=4000)
    weights = np.array([r.weight for r in mixed.select("weight", "row.source").distinct().collect()])
    assert abs(-(weights * np.log(weights)).sum() / np.log(4) - 0.9) < 1e-3
    total = mixed.select(source_mixing.word_count(F.col("row.text")).alias("t")).agg(F.sum("t")).first()[0]
    assert abs(total - 4000) <= 40
    assert source_mixing.mix(uneven.limit(0), max_repeats=2.0).count() == 0


def test_mix_weights_are_powers_of_the_shares(uneven):
    tokens = source_mixing.word_count(F.col("text"))
    shares = {r.source: r.n for r in uneven.groupBy("source").agg(F.sum(tokens).alias("n")).collect()}
    rows = source_mixing.mix(uneven, target_entropy=0.9, token_budget=4000).select("weight", "row.source").distinct().collect()
    size = np.array([shares[r.source] for r in rows], float)

    def weights(exponent):
        power = (size / size.sum()) ** exponent
        return power / power.sum()

    tried = [(abs(-(w * np.log(w)).sum() / np.log(4) - 0.9), e) for e in np.linspace(0, 1, 10_001) for w in [weights(e)]]
    assert np.allclose([r.weight for r in rows], weights(min(tried)[1]), atol=2e-3)


def test_shards_move_only_into_what_grew(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"), F.lit(1).alias("shard"))
    tree = shard_tree.even_tree(12, regions=3)
    heavier = {r: {k: dict(s) for k, s in racks.items()} for r, racks in tree.items()}
    heavier["region-1"]["rack-0"][1] = 3.0
    rows = docs.select(shard_tree.shard_of(F.col("doc_id"), tree).alias("a"),
                       shard_tree.shard_of(F.col("doc_id"), shard_tree.with_shard(tree, 12)).alias("b"),
                       shard_tree.shard_of(F.col("doc_id"), heavier).alias("c")).toPandas()
    assert rows.a.value_counts().between(1400, 1950).all() and set(rows.a) == set(range(12))
    assert set(rows.b[rows.a != rows.b]) == {12}
    region = np.array([s % 3 for s in range(12)])
    moved = rows[rows.a != rows.c]
    assert (region[moved.c] == 1).all() and len(moved) < 9000


def test_slots_have_no_gaps(spark):
    docs = spark.createDataFrame([(i % 50 if i % 9 else None, None if i % 4 == 0 else "ü" * (i % 5), "s", "", "")
                                  for i in range(400)], DOCS)
    got = shard_tree.assign(docs, shard_tree.even_tree(5)).toPandas()
    for _, part in got.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    found = sorted(got[["size", "text_crc32"]].itertuples(index=False, name=None))
    texts = [(r.text or "").encode() for r in docs.collect()]
    assert found == sorted((len(t) + 16, zlib.crc32(t)) for t in texts)
    assert shard_tree.assign(docs.limit(0), shard_tree.even_tree(5)).count() == 0
