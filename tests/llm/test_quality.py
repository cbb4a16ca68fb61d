"""Quality rules and classifier on small made-up texts and on held-out labels."""

import collections
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.llm import quality_outliers, quality_trees

SCHEMA = "doc_id long, text string, lang string, source string, stats string, cell string"


def rows_of(texts):
    return [(i, t, "en" if i % 3 else None, "a" if i % 2 else None, "x", "y") for i, t in enumerate(texts)]


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    at = collections.defaultdict(list)
    for i in range(len(words) - 4):
        at[tuple(words[i:i + 5])].append(i)
    covered = {j for found in at.values() if len(found) > 1 for i in found for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), failed)


def test_statistics_match_a_plain_count(spark):
    rng = np.random.default_rng(1)
    texts = [None, "", " \t\n\x0b\x0c\r ", "one", "a b c d e a b c d e", "x y " * 3000, "é ü ß\nß\n\n ß\n",
             "a|b <c> #1\na|b <c> #1", "\n".join(["same line here again ok"] * 4 + ["other words"] * 2)]
    texts += [" ".join(rng.choice(list("abcd"), int(n))) for n in rng.integers(1, 300, 30)]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    got = quality_outliers.judge(docs, carry=["doc_id"]).select("row.doc_id", "stats.*", "base_failed").collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected(
            texts[r.doc_id]), texts[r.doc_id]


def test_junk_is_rejected_and_columns_stay(spark):
    rng = np.random.default_rng(2)
    letters = list("abcdefghij")
    plain = [" ".join("".join(rng.choice(letters, int(k))) for k in rng.integers(2, 9, 120)) for _ in range(300)]
    junk = [" ".join(w + "%%%" for w in t.split()) for t in plain[:20]]
    docs = spark.createDataFrame(rows_of(plain + junk), SCHEMA)
    kept = quality_outliers.reject_outliers(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert len(ids & set(range(300))) >= 298 and not ids & set(range(300, 320))
    assert quality_outliers.judge(docs.limit(0)).count() == 0


@pytest.mark.parametrize("copies", [108, 164])  # 35 and 45 percent of the group
def test_copies_of_one_junk_text_are_rejected(spark, copies):
    rng = np.random.default_rng(9)
    letters = list("abcdefghij")
    plain = [" ".join("".join(rng.choice(letters, int(k))) for k in rng.integers(2, 9, 120)) for _ in range(200)]
    junk = " ".join(w + "%" * (k % 3 == 0) for k, w in enumerate(plain[0].split()))  # made up for the test
    rows = [(i, t, "en", "a", "x", "y") for i, t in enumerate(plain + [junk] * copies)]
    ids = {r.doc_id for r in quality_outliers.reject_outliers(spark.createDataFrame(rows, SCHEMA)).select("doc_id").collect()}
    assert len(ids & set(range(200))) >= 198 and max(ids) < 200


def test_documents_are_not_judged_by_other_languages(spark):
    rng = np.random.default_rng(10)
    letters = list("abcdefghij")

    def texts(n, longer):
        return [" ".join("".join(rng.choice(letters, int(k))) for k in rng.integers(2, 9, 200) + longer) for _ in range(n)]

    rows = [(t, "aa", "web") for t in texts(90, 0)] + [(t, "bb", "web") for t in texts(10, 4)]
    rows += [(t, "cc", "web") for t in texts(120, 4)] + [(t, "cc", "few") for t in texts(5, 4) + texts(5, 40)]
    docs = spark.createDataFrame([(i, t, lang, source, "x", "y") for i, (t, lang, source) in enumerate(rows)], SCHEMA)
    got = {r.doc_id: r for r in quality_outliers.judge(docs, carry=["doc_id"]).select("row.doc_id", "kept", "distance").collect()}
    assert all(got[i].kept for i in range(225)) and not any(got[i].kept for i in range(225, 230))


def test_one_document_more_changes_distances_little(spark):
    rng = np.random.default_rng(12)
    letters = list("abcdefghij")
    plain = [" ".join("".join(rng.choice(letters, int(k))) for k in rng.integers(2, 9, 150)) for _ in range(110)]
    odd = [" ".join(w + "%" * (k % every == 0) for k, w in enumerate(plain[0].split())) for every in (1, 3, 20)]
    found = []
    for count in (90, 99, 100, 110):
        docs = spark.createDataFrame(rows_of(odd + plain[:count]), SCHEMA).withColumns(
            {"lang": F.lit("en"), "source": F.lit("a")})
        rows = quality_outliers.judge(docs, carry=["doc_id"]).select("row.doc_id", "distance", "kept").collect()
        found.append({r.doc_id: (r.distance, r.kept) for r in rows})
    for before, after in zip(found, found[1:]):
        assert all(before[i][1] == after[i][1] for i in before)
        assert all(0.5 < after[i][0] / before[i][0] < 2 for i in range(2))


def concentrated(x, floors):
    """Centre and covariance of the nearest half by the same steps, on whole rows in numpy."""
    mid = np.median(x, axis=0)
    cov = np.diag((1.4826 * np.median(np.abs(x - mid), axis=0)) ** 2 + floors ** 2)
    widen = quality_outliers.NEAREST / quality_outliers.chi_square_cdf(
        quality_outliers.chi_square_quantile(quality_outliers.NEAREST, len(floors)), len(floors) + 2)
    for _ in range(quality_outliers.STEPS):
        off = x - mid
        near = x[np.argsort((off @ np.linalg.inv(cov) * off).sum(axis=1))[:-(-len(x) // 2)]]
        mid, cov = near.mean(axis=0), widen * np.cov(near.T, bias=True) + np.diag(floors ** 2)
    return mid, cov


def test_estimate_agrees_with_numpy(spark):
    rng = np.random.default_rng(13)
    x = rng.normal(size=(4000, 4)) @ rng.normal(size=(4, 4)) * 3 + 5
    x[:900] = 150 + rng.normal(size=(900, 4))
    floors = np.array(list(quality_outliers.COMPARED.values()))
    points = spark.createDataFrame([("g", *map(int, np.round(r * quality_outliers.FIXED_POINT))) for r in x],
                                   "cell string, x_0 long, x_1 long, x_2 long, x_3 long")
    start_mid = np.median(x, axis=0)
    start = np.diag((1.4826 * np.median(np.abs(x - start_mid), axis=0)) ** 2 + floors ** 2)
    row = {"cell": "g"} | {f"mu_{i}": float(start_mid[i]) for i in range(4)} | {
        f"c_{i}_{j}": float(start[i, j]) for i in range(4) for j in range(i + 1)}
    est = quality_outliers._inverse_factor(spark.createDataFrame([row]), range(4))
    for _ in range(quality_outliers.STEPS):
        est = quality_outliers._concentrate(points, est, floors.tolist())
    got = est.first()
    factor = np.array([[got[f"m_{i}_{j}"] if j <= i else 0.0 for j in range(4)] for i in range(4)])
    mid, cov = concentrated(x, floors)
    assert np.allclose([got[f"mu_{i}"] for i in range(4)], mid, atol=0.3)
    assert np.allclose(np.linalg.inv(factor.T @ factor), cov, rtol=0.1, atol=0.5)


def test_trees_separate_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    rows = quality_trees.document_quality(spark, sf001).filter("held_out").join(labels, "doc_id").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    poor = np.array([r.score for r in rows if r.quality == 0])
    assert len(poor) and (good[:, None] > poor).mean() > 0.95
    assert all(r.predicted == (r.score >= 0.3) for r in rows)


def test_trees_with_odd_input(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "some words here")], "doc_id long, text string")
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    trees = quality_trees.train(docs, none)
    assert [r.s for r in docs.select(quality_trees.scored(F.col("text"), trees).alias("s")).collect()] == [0.5] * 4
    assert quality_trees.keep_good(docs.limit(0), none).count() == 0
    x = np.array([[0.0], [1.0]] * 50, np.float32)
    scores = quality_trees.fit(np.repeat(x, len(quality_trees.STATISTICS), axis=1), x[:, 0]).score(
        np.repeat(x[:2], len(quality_trees.STATISTICS), axis=1))
    assert scores[0] < 0.1 and scores[1] > 0.9
