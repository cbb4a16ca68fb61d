"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves of about a thousand characters, always at a single blank
between two other characters. No token can reach across such a blank, whatever
stands around it, so the leaves' token counts add up to the text's. They are the
leaves of a segment tree whose inner nodes hold the characters and tokens below.

An edit is located by descending the tree. It touches the leaves that it overlaps,
and a neighbour as well if it changes one of the three characters that make the
boundary safe. Only those leaves are encoded again; sums change along their paths.
"""

from __future__ import annotations

import base64
import functools
import os
from dataclasses import dataclass

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAF_CHARS = 1000
RANK_FILE = "byte_bpe_50k.tiktoken"
# How this vocabulary's tokenizer splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SAFE_CUT = regex.compile(r"(?<=\S) (?=\S)")

TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"


@functools.cache
def encoding(folder: str) -> tiktoken.Encoding:
    """The tokenizer in ``folder``, loaded once per Python worker."""
    with open(os.path.join(folder, RANK_FILE), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _leaves(text: str) -> list[str]:
    leaves, start = [], 0
    while len(text) - start > LEAF_CHARS and (cut := SAFE_CUT.search(text, start + LEAF_CHARS)):
        leaves.append(text[start:cut.start()])
        start = cut.start()
    return [*leaves, text[start:]]


@dataclass
class TokenTree:
    """Characters and tokens below each node; node k has the children 2k and 2k + 1, the root is 1."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, text: str, count) -> TokenTree:
        leaves = _leaves(text)
        width = 1 << (len(leaves) - 1).bit_length()
        tree = cls([0] * 2 * width, [0] * 2 * width)
        tree.chars[width:width + len(leaves)] = map(len, leaves)
        tree.tokens[width:width + len(leaves)] = map(count, leaves)
        for node in range(width - 1, 0, -1):
            tree._add_up(node)
        return tree

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place`` (the last one at the text's end), and its first place."""
        node, start = 1, 0
        place = min(place, self.chars[1] - 1)
        while 2 * node < len(self.chars):
            node *= 2
            if place >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(self, text: str, start: int, stop: int, new: str, count) -> tuple[str, int]:
        """Put ``new`` for the characters from ``start`` to ``stop``; returns the text and how much was encoded."""
        if not self.chars[1]:
            first, begin, last, end = len(self.chars) // 2, 0, len(self.chars) // 2, 0
        else:
            first, begin = self.leaf_at(max(0, start - 2))  # a boundary rests on the characters around its blank
            last, at = self.leaf_at(min(stop + 1, self.chars[1] - 1))
            end = at + self.chars[last]
        changed = text[begin:start] + new + text[stop:end]
        for leaf in range(first, last + 1):
            self.chars[leaf] = len(changed) if leaf == first else 0
            self.tokens[leaf] = count(changed) if leaf == first else 0
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self._add_up(node)
        return text[:begin] + changed + text[end:], len(changed)


def _counter(folder: str | None):
    encode = encoding(folder or os.environ["TOKENIZER_DIR"]).encode_ordinary
    return lambda text: len(encode(text)) if text else 0


def token_tree(text: Column, folder: str | None = None) -> Column:
    """The token tree of each text; ``tokens[1]`` is its token count. Null counts as empty."""
    @F.arrow_udf(TREE_TYPE)
    def build(texts: pa.Array) -> pa.Array:
        count = _counter(folder)
        trees = [TokenTree.of(t or "", count) for t in texts.to_pylist()]
        return _as_arrow(trees)

    return build(text)


def _as_arrow(trees: list[TokenTree]) -> pa.Array:
    ints = pa.list_(pa.int32())
    return pa.StructArray.from_arrays([pa.array([t.chars for t in trees], ints), pa.array([t.tokens for t in trees], ints)],
                                      ["chars", "tokens"])


def recount(text: Column, tree: Column, edits: Column, folder: str | None = None) -> Column:
    """Apply ``edits`` to each text; a struct (text, tree, encoded) with the characters that were encoded again.

    ``edits`` is an array of (start, stop, new): put ``new`` for the characters
    from ``start`` up to ``stop`` of the stored text. Places beyond its end mean
    the end; a null ``new`` deletes. An edit with start = stop inserts. Insertions
    at one place follow in the order of the array, before what replaces the text
    behind them. Of edits whose spans overlap, the one that starts last counts; of
    those that start together, the longest, then the last of the array. Repeated
    edits count once. Null edits change nothing.
    """
    @F.arrow_udf(f"struct<text: string, tree: {TREE_TYPE}, encoded: long>")
    def apply(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        count = _counter(folder)
        new_texts, new_trees, work = [], [], []
        for body, stored, changes in zip(texts.to_pylist(), trees.to_pylist(), edits.to_pylist()):
            body, tree, encoded = body or "", TokenTree(stored["chars"], stored["tokens"]), 0
            free = len(body)
            listed = dict.fromkeys((e["start"], e["stop"], e["new"] or "") for e in changes or ()
                                   if e is not None and None not in (e["start"], e["stop"]))
            wanted = [(min(max(0, start), free), min(max(start, stop, 0), free), k, new)
                      for k, (start, stop, new) in enumerate(listed)]
            done_from = free
            for start, stop, _, new in sorted(wanted, reverse=True):  # from the end, so earlier places stay right
                if stop <= done_from:
                    body, again = tree.replace(body, start, stop, new, count)
                    encoded, done_from = encoded + again, start
            new_texts.append(body)
            new_trees.append(tree)
            work.append(encoded)
        return pa.StructArray.from_arrays([pa.array(new_texts, pa.string()), _as_arrow(new_trees),
                                           pa.array(work, pa.int64())], ["text", "tree", "encoded"])

    return apply(text, tree, edits)


def count_after_edits(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, edited_tokens, edited_chars, encoded_chars) for rows of (doc_id, text, edits)."""
    counted = docs.select("doc_id", "text", "edits", token_tree(F.col("text"), folder).alias("tree"))
    after = counted.select("doc_id", F.get("tree.tokens", F.lit(1)).cast("long").alias("n_tokens"),
                           recount(F.col("text"), F.col("tree"), F.col("edits"), folder).alias("after"))
    return after.select("doc_id", "n_tokens", F.get("after.tree.tokens", F.lit(1)).cast("long").alias("edited_tokens"),
                        F.length("after.text").cast("long").alias("edited_chars"),
                        F.col("after.encoded").alias("encoded_chars"))
