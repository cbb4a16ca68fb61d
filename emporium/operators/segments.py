"""Splitting a series of counts where its level shifts."""

from __future__ import annotations

import numpy as np


def level_segments(counts: np.ndarray, expected: np.ndarray, penalty: float) -> list[int]:
    """Where the segments of a series start, such that they explain it best.

    A segment with A counts where E were expected has the level A / E and is worth
    A ln(A / E) - ``penalty``: the likelihood of Poisson counts at that level. The
    segmentation worth most is found by dynamic programming from the end of the series.
    Equal ones go to the fewest segments, then to the earliest cuts.
    """
    n = len(counts)
    a, e = np.append(0.0, np.cumsum(counts, dtype=float)), np.append(0.0, np.cumsum(expected, dtype=float))
    worth, parts, ends = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for start in range(n - 1, -1, -1):
        total, base = a[start + 1:] - a[start], e[start + 1:] - e[start]
        log = np.log(np.where(total > 0, total, 1) / np.where(total > 0, base, 1))
        value = total * log - penalty + worth[start + 1:]
        best = value.max()
        equal = np.flatnonzero(value >= best - 1e-9 * (1 + abs(best)))  # sums of logarithms have rounding errors
        end = start + 1 + equal[np.argmin(parts[start + 1 + equal])]
        worth[start], parts[start], ends[start] = value[end - start - 1], parts[end] + 1, end
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = int(ends[at])
    return starts
