"""Rings, communities and duplicate accounts against plain versions."""

import random
from collections import Counter, defaultdict

import pytest
from emporium.operators.graph import components
from emporium.plans.behavior import clean_rows


def groups_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            root[n] = n = root[root[n]]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_long_chains_and_loops_are_components(spark):
    links = [(i, i + 1) for i in range(500)] + [(1000, 1000), (2000, 1999), (1999, 2000)]
    random.Random(1).shuffle(links)
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(501)} | {1000: 1000, 1999: 1999, 2000: 1999}


def cores(neighbours):
    """Core numbers by taking off the node with the fewest links, again and again."""
    left, core, k = {n: set(v) for n, v in neighbours.items()}, {}, 0
    while left:
        node = min(left, key=lambda n: len(left[n]))
        k = max(k, len(left[node]))
        core[node] = k
        for other in left.pop(node):
            left[other].discard(node)
    return core


def expected_rings(pairs):
    neighbours = defaultdict(set)
    for user, device in pairs:
        neighbours["user", user].add(("device", device))
        neighbours["device", device].add(("user", user))
    core = cores(neighbours)
    dense = [n for n in core if core[n] >= 2]
    ring = groups_of(dense, [(n, m) for n in dense for m in neighbours[n] if core[m] >= 2])
    members = defaultdict(list)
    for node, name in ring.items():
        members[name].append(node)
    out = set()
    for node in core:
        inside = members[ring[node]] if node in ring else []
        users = [key for kind, key in inside if kind == "user"]
        out.add((node[0], str(node[1]), len(neighbours[node]), core[node],
                 *((min(users), len(users), len(inside) - len(users)) if inside else (None, None, None))))
    return out


def modularity(pairs, group):
    m, inside, degree = sum(pairs.values()), Counter(), Counter()
    for (a, b), w in pairs.items():
        degree[group[a]] += w
        degree[group[b]] += w
        inside[group[a]] += w if group[a] == group[b] else 0
    return sum(inside[g] / m - (degree[g] / (2 * m)) ** 2 for g in degree)


def one_by_one(pairs):
    """Every goods moves to its best group in turn until none moves."""
    near, degree = defaultdict(Counter), Counter()
    for (a, b), w in pairs.items():
        near[a][b] += w
        near[b][a] += w
        degree[a] += w
        degree[b] += w
    m, group, total = sum(pairs.values()), {n: n for n in near}, Counter(degree)
    moved = True
    while moved:
        moved = False
        for node in sorted(near):
            weight = Counter()
            for other, w in near[node].items():
                weight[group[other]] += w
            own = group[node]
            total[own] -= degree[node]
            gain = {g: weight[g] - degree[node] * total[g] / (2 * m) for g in {*weight, own}}
            best = max(gain, key=lambda g: (gain[g], g == own, -g))
            if gain[best] > gain[own] + 1e-9:
                group[node], moved = best, True
            total[group[node]] += degree[node]
    return group


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
