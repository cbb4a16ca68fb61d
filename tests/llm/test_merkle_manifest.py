"""The Merkle manifest against plain trees, with sources of many sizes and odd rows."""

from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.llm.merkle_manifest import address, nodes_in, prove

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, place long"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    values = (doc_id, source, lang, n_chars, text)
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves):
    """The root, and for each leaf its (left, right) siblings upwards."""
    paths, at, row = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(row) > 1:
        for k, i in enumerate(at):
            run = i // 3 * 3
            paths[k].append(("".join(row[run:i]), "".join(row[i + 1:run + 3])))
            at[k] = i // 3
        row = [digest(*row[i:i + 3]) for i in range(0, len(row), 3)]
    return row[0], paths


def expected(rows, changed):
    by_source = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5]))):
        by_source.setdefault(row[1], []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(*r[:5]) for r in by_source[s]]) for s in names}
    root, above = tree([trees[s][0] for s in names])
    out = []
    for name, upper in zip(names, above):
        for row, path in zip(by_source[name], trees[name][1]):
            found = leaf(*row[:4], changed(row))
            for left, right in path + upper:
                found = digest(left, found, right)
            siblings = digest(*[left + right for left, right in path + upper])
            out.append((row[0], leaf(*row[:5]), trees[name][0], root, siblings, found, found == root))
    return out


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=str)


@pytest.mark.parametrize("levels", range(1, 7))
def test_every_node_has_its_own_address(levels):
    places = np.concatenate([address(levels, d, np.arange(3 ** d)) for d in range(levels)])
    assert sorted(places) == list(range(nodes_in(levels)))
    assert places[0] == 0


def test_small_parts_of_a_block_lie_together():
    # A subtree in the lower half of a block of four levels is one run of four nodes.
    parent, children = address(4, 2, np.arange(9)), address(4, 3, np.arange(27)).reshape(9, 3)
    assert (np.sort(np.column_stack([parent, children])) == parent[:, None] + np.arange(4)).all()


def test_proofs_equal_plain_trees(spark):
    rows, number = [], 0
    for size, source in enumerate([None, "", "a", "B", "é", "web/\N{GRINNING FACE}", *[f"s{i}" for i in range(12)]], 1):
        for _ in range(size * size):
            number += 1
            text = [None, "", "one\ntwo", "line\n" * 3, "ü\0x"][number % 5]
            rows.append((number, source, "en" if number % 3 else None, number if number % 4 else None, text, "x", 5))
    rows += [(None, "a", None, None, "no id\n", "x", 5), rows[10], rows[10]]

    def found(row):
        return row[4].replace("\n", "") if row[4] and row[0] and crc32(str(row[0]).encode()) % 2 == 0 else row[4]

    even = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    later = F.when(even, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = prove(spark.createDataFrame(rows, SCHEMA).repartition(5), later).collect()
    assert in_order(got) == in_order(expected(rows, found))


def test_large_source_spans_several_blocks(spark):
    rows = [(i, "big" if i % 3 else "other", "en", 1, f"text {i}\n", "", 0) for i in range(9000)]
    got = prove(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r.verified for r in got)
    assert in_order(got) == in_order(expected(rows, lambda r: r[4]))


def test_empty_table_and_single_row(spark):
    assert prove(spark.createDataFrame([], SCHEMA)).count() == 0
    row = (7, "only", "en", 2, "hi", "", 0)
    got = prove(spark.createDataFrame([row], SCHEMA)).first()
    assert got.root == got.subroot == got.leaf == leaf(*row[:5])
    assert got.proof_sha256 == digest() and got.verified
