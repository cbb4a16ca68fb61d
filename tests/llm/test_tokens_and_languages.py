"""Tokenizer, token counts and word languages."""

import os
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emporium.llm import streaming_bpe, token_counts, word_language

# Made-up texts with unusual characters, long words and the names of special tokens.
TEXTS = ["", "  ", "Don't I'LL we've", "ΑΣ İstanbul ǅ ß", "a<|endoftext|>b <|x|>", "é ﬁ ½ x²", "日本語 漢字", "👍🏽👨‍👩 ok",
         "x y\x1cq\x85w​v　z", "a" * 700, "ab" * 900 + " x " + "!" * 300, "\0\x01 �", "word " * 9000]


def test_encoding_and_decoding_equal_the_library(spark):
    library = Tokenizer.from_file(streaming_bpe.tokenizer_path())
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, None])], "doc_id long, text string")
    rows = docs.select("text", streaming_bpe.round_trip(F.col("text"), named=True).alias("r"),
                       streaming_bpe.encode(F.col("text")).alias("ids")).collect()
    for r in rows:
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.ids == r.r.ids, r.text
        assert r.r.text == library.decode(want, skip_special_tokens=False)
    ids = docs.limit(3).select(streaming_bpe.decode(streaming_bpe.encode(F.col("text"))).alias("t")).collect()
    assert [r.t for r in ids] == ["", "", "don 't i 'll we 've "]


def test_pieces_end_where_words_end(monkeypatch):
    monkeypatch.setattr(streaming_bpe, "PIECE_CHARS", 3)
    library = Tokenizer.from_file(streaming_bpe.tokenizer_path())
    tokenizer, rng = streaming_bpe.load(streaming_bpe.tokenizer_path()), random.Random(6)
    parts = ["a", "word", "İ", "é", "e\u0301", "\u0301", "'s", "'", "7", "½", " ", "\n", "\t", ".", ",", "!?", "。", "漢字", "が", "か\u3099",
             "\u0958", "<|endoftext|>", "<|", "Σ"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=12))
        ids = np.frombuffer(b"".join(tokenizer.encode(text)), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, text


def test_a_long_word_is_not_listed_symbol_by_symbol():
    tokenizer = streaming_bpe.load(streaming_bpe.tokenizer_path())
    word = "banana" * 100_000
    tracemalloc.start()
    ids = b"".join(tokenizer.encode(word))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert "".join(tokenizer.decode(ids)) == word + " " and peak < 5 * len(word) + 1_000_000  # a list takes 8 bytes each


def test_streaming_gives_the_same_tokens_with_little_held():
    tokenizer, rng = streaming_bpe.load(streaming_bpe.tokenizer_path()), random.Random(4)
    for size in (70, 900, 5000):
        ids = [tokenizer.inner[b] for b in "".join(rng.choices("theinganrdouis", k=size)).encode()]
        assert list(tokenizer.merges.stream(ids)) == tokenizer.merges.encode(ids.copy())


def test_lookahead_follows_chains_of_merges():
    # With the merges cd, bc, ab in this order, whether "ab" forms depends on the "d" two places on.
    merges = streaming_bpe.Merges([(2, 3, 5), (1, 2, 6), (0, 1, 7)], {0: 1, 1: 1, 2: 1, 3: 1, 5: 2, 6: 2, 7: 2})
    assert merges.lookahead >= 2
    assert merges.encode([0, 1, 2, 3]) == [7, 5] and merges.encode([0, 1, 2]) == [0, 6]


def test_counts_after_edits_equal_a_full_count(spark):
    encode = token_counts.encoding(os.environ["TOKENIZER_DIR"]).encode_ordinary
    rng = random.Random(5)
    rows = [(0, None, None), (1, "", [(0, 5, "new text")]), (2, "abc", [(1, 2, None), (1, 2, None), (9, 9, " end")])]
    for i in range(3, 60):
        text = "".join(rng.choices(["word", " ", "  ", "\n", "don't ", "x9", "é", ". "], k=rng.choice([5, 400, 3000])))
        starts = sorted(rng.sample(range(len(text) + 1), 4))
        edits = [(a, rng.randint(a, b), rng.choice(["", " ", "q", " two words ", "\n\n"])) for a, b in zip(starts, starts[1:])]
        rows.append((i, text, edits))
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: int, stop: int, new: string>>")
    tree = docs.withColumn("tree", token_counts.token_tree(F.col("text")))
    got = tree.select("*", token_counts.recount(F.col("text"), F.col("tree"), F.col("edits")).alias("after")).collect()
    for r in got:
        text = r.text or ""
        assert r.tree.tokens[1] == len(encode(text))
        for e in sorted({(e.start, e.stop, e.new) for e in r.edits or []}, key=lambda e: e[0], reverse=True):
            text = text[:e[0]] + (e[2] or "") + text[e[1]:]
        assert r.after.text == text and r.after.tree.tokens[1] == len(encode(text)), r.doc_id
        assert r.after.tree.chars[1] == len(text)
    assert token_counts.count_after_edits(docs.limit(0)).count() == 0


def test_edits_that_meet_all_count(spark):
    encode = token_counts.encoding(os.environ["TOKENIZER_DIR"]).encode_ordinary
    cases = [  # text, edits, result
        (None, [(0, 12, " one"), (0, 0, " two")], " one two"),
        ("abc", [(3, 15, " one"), (3, 3, " two"), (3, 3, " one")], "abc one two one"),
        ("abcdef", [(2, 4, "X"), (2, 2, "2"), (2, 2, "1"), (4, 4, "Y"), (0, 2, "")], "21XYef"),
        ("abcdef", [(1, 4, "lost"), (2, 2, "+"), (3, 5, "-"), (3, 4, "lost")], "ab+c-f")]
    docs = spark.createDataFrame([(i, t, e) for i, (t, e, _) in enumerate(cases)],
                                 "doc_id long, text string, edits array<struct<start: int, stop: int, new: string>>")
    tree = docs.withColumn("tree", token_counts.token_tree(F.col("text")))
    got = tree.select("doc_id", token_counts.recount(F.col("text"), F.col("tree"), F.col("edits")).alias("after")).collect()
    for r in got:
        want = cases[r.doc_id][2]
        assert r.after.text == want and r.after.tree.tokens[1] == len(encode(want))


@pytest.fixture(scope="module")
def chain():
    words = {"aa": ["wort", "und", "nicht", "schule", "haus"], "bb": ["the", "thing", "with", "house", "other"]}
    rng = random.Random(6)
    texts = [(" ".join(rng.choices(words[x], k=80)).encode(), x) for x in words for _ in range(40)]
    return word_language.fit([t for t, _ in texts], [x for _, x in texts])


def test_words_of_mixed_text_get_their_own_language(chain):
    text = b"the other thing with house und nicht schule haus wort und nicht the house with other"
    found = chain.probabilities(word_language.Words.of([b"wort", text]))[0].argmax(axis=1)
    assert found.tolist() == [0] + [1] * 5 + [0] * 7 + [1] * 4
    langs, scores = word_language.predict(chain, [b"", b"12 % !", "。 ¿".encode(), b"the thing", b"wort " * 5000])
    assert langs == ["und", "und", "und", "bb", "aa"] and scores[:3] == [0, 0, 0] and min(scores[3:]) > 0.8


@pytest.mark.parametrize("cells", [word_language.SECTION_CELLS, 1])  # in one section, and in many
def test_marginals_match_a_plain_recursion(cells, monkeypatch):
    monkeypatch.setattr(word_language, "SECTION_CELLS", cells)
    rng = np.random.default_rng(7)
    evidence, moves, begins = rng.normal(size=(500, 3)), rng.normal(size=(3, 3)), rng.random(500) < 0.03
    begins[0] = True
    here, move, ahead, behind = np.exp(evidence), np.exp(moves), np.ones((500, 3)), np.ones((500, 3))
    for t in range(500):
        ahead[t] = here[t] if begins[t] else ahead[t - 1] @ move * here[t]
        ahead[t] /= ahead[t].sum()
    for t in range(498, -1, -1):
        behind[t] = 1 if begins[t + 1] else move @ (here[t + 1] * behind[t + 1])
        behind[t] /= behind[t].sum()
    want = ahead * behind / (ahead * behind).sum(axis=1, keepdims=True)
    assert np.abs(word_language.forward_backward(evidence, moves, begins)[0] - want).max() < 1e-5


def test_sections_change_no_evidence(chain, monkeypatch):
    words = word_language.Words.of([b"wort und", b"", b"x " + b"long" * 50 + b" the house", b"thing"])
    whole = chain.evidence(words)
    for cells in (1, 7, 40, 300):
        monkeypatch.setattr(word_language, "SECTION_CELLS", cells)
        assert np.allclose(chain.evidence(words), whole)


def test_a_hundred_languages_fit_in_a_gigabyte():
    rng, k = np.random.default_rng(3), 100
    model = word_language.Chain([f"l{i:02}" for i in range(k)], np.zeros((1 << word_language.TABLE_BITS, k), np.float32),
                                np.eye(k, dtype=np.float32))
    model.table += rng.normal(size=k).astype(np.float32)
    text = b"some words of a text " * (word_language.BATCH_BYTES // 21)
    tracemalloc.start()
    langs, _ = word_language.predict(model, [text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1e9 and langs == [f"l{model.table[0].argmax():02}"]


def test_held_out_documents_get_their_language(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = word_language.document_languages(spark, sf001).filter("held_out").join(docs, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97 and all(0 <= r.score <= 1 for r in rows)


def test_languages_without_training_texts(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "some text", None)], "doc_id long, text string, lang string")
    model = word_language.train(docs)
    found = docs.select(word_language.language_of(F.col("text"), model).alias("x")).collect()
    assert [(r.x.lang, r.x.score) for r in found] == [("und", 0.0)] * 2
