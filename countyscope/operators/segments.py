"""Optimal segmentation of short series into stretches of equal level."""

from __future__ import annotations

import numpy as np


def best_cuts(levels: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Where the segments of ``levels`` start, for the least sum of squared deviations from the
    segments' means plus ``penalty`` per segment.

    Segments hold ``shortest`` values at least; a series too short for two is one. Of equally good
    solutions (within rounding) the one with fewest segments counts, then the earliest cuts. Takes
    time with the square of the length, and memory with the length.
    """
    n = len(levels)
    centred = levels - levels.mean() if n else levels
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred ** 2))
    slack = 1e-9 * squares[-1]
    # For each start: least cost from there to the end, number of segments, and end of the first one.
    cost, count, end = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0.0
    for i in [*range(n - shortest, 0, -1), 0] if n else []:
        ends = np.append(np.arange(i + shortest, n - shortest + 1), n)
        inside = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = np.maximum(inside, 0.0) + penalty + cost[ends]
        near = np.flatnonzero(total <= total.min() + slack)
        best = near[np.argmin(count[ends[near]])]
        cost[i], count[i], end[i] = total[best], count[ends[best]] + 1, ends[best]
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = int(end[at])
    return starts
