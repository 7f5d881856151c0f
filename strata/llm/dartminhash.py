"""Min-hash signatures of weighted sets by throwing hashed darts.

Each element owns an area: its weight by an endless time axis. Darts hit it at the times of a random
process drawn from the element's hash alone, so equal elements of different sets get the same darts.
Weights are cut into regions that double in width; a dart counts if it lands below the element's weight.
Every dart aims at one coordinate, and each coordinate keeps its earliest dart. Two sets agree in a
coordinate with the chance of their weighted Jaccard similarity. A set of n elements costs about
n + k log k steps for k coordinates instead of n * k.
"""

from __future__ import annotations

import numpy as np

from strata.llm.textarrays import mix, unit


def _regions(weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each element the regions that its weight reaches into: element, lower bound and width."""
    count = 1 + np.ceil(np.log2(np.maximum(weight, 1))).astype(np.int64)
    element = np.repeat(np.arange(len(weight)), count)
    level = np.arange(len(element)) - np.repeat(np.cumsum(count) - count, count)
    low = np.where(level == 0, 0.0, 2.0 ** (level - 1))
    return element, low, np.where(level == 0, 1.0, low)


def signatures(element: np.ndarray, weight: np.ndarray, owner: np.ndarray, n: int, k: int) -> np.ndarray:
    """``n`` rows of ``k`` values for elements (64-bit hashes, each once per owner) of positive weight; owners without elements get zeros."""
    which, low, width = _regions(weight)
    reach, of = weight[which], owner[which]
    dart = mix(element[which] + (low + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    time = -np.log(unit(mix(dart))) / width
    total = np.bincount(owner, weight, n)
    until = (np.log(k) + 3) * k / np.maximum(total, 1e-9)
    earliest, value = np.full(n * k, np.inf), np.zeros(n * k, dtype=np.uint64)
    open_ = total > 0
    while open_.any():
        active = np.flatnonzero(open_[of] & (time < until[of]))
        while len(active):
            dart[active] = thrown = mix(dart[active] + np.uint64(1))
            hit = low[active] + width[active] * unit(mix(thrown ^ np.uint64(0xA5A5A5A5))) <= reach[active]
            slot = of[active] * k + (thrown % np.uint64(k)).astype(np.int64)
            slot, when, what = slot[hit], time[active][hit], thrown[hit]
            order = np.lexsort((when, slot))
            first = order[np.append(True, slot[order][1:] != slot[order][:-1])] if len(order) else order
            first = first[when[first] < earliest[slot[first]]]
            earliest[slot[first]], value[slot[first]] = when[first], what[first]
            time[active] -= np.log(unit(mix(thrown ^ np.uint64(0x5A5A5A5A)))) / width[active]
            active = active[time[active] < until[of[active]]]
        open_ &= ~np.isfinite(earliest).reshape(n, k).all(axis=1)
        until = np.where(open_, 2 * until, until)
    return value.reshape(n, k)
