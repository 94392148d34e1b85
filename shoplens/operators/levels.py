"""Lasting levels of a daily series: exact search for the days on which its mean moved."""

from __future__ import annotations

import numpy as np


def level_starts(values: np.ndarray, shortest: int = 28) -> list[int]:
    """The first place of each level of ``values``, which has a value for every day.

    Of all ways to cut the series into levels of ``shortest`` days or more, the one
    with the least sum of squared deviations from each level's mean plus a price per
    cut.  The price is 2 v ln(n), where v is the noise from one day to the next, so
    a steady trend of noise alone isn't cut.  On ties the fewest cuts win, then the
    earliest.  A series too short to cut is one level.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    price = np.square(np.diff(values)).sum() / (n - 1) * np.log(n)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred * centred))
    rounding = 1e-11 * squares[-1]
    # From the last day back: the least cost of the days from i on, the cuts it takes, and where its first level ends.
    cost, cuts, end = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    for i in range(n - shortest, -1, -1):
        ends = np.append(np.arange(i + shortest, n - shortest + 1), n)
        deviation = squares[ends] - squares[i] - np.square(sums[ends] - sums[i]) / (ends - i)
        total = deviation + np.where(ends < n, price + cost[ends], 0.0)
        tied = ends[total <= total.min() + rounding]
        needed = np.where(tied < n, cuts[tied] + 1, 0)
        end[i] = tied[np.argmin(needed)]
        cost[i], cuts[i] = total.min(), needed.min()
    starts = [0]
    while end[starts[-1]] < n:
        starts.append(int(end[starts[-1]]))
    return starts
