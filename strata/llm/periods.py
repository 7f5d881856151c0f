"""Find stretches of text in which the same words repeat at a fixed distance, and collapse them.

A run is a stretch of words with smallest period ``q`` that no neighbouring word extends; it counts from
``TIMES * q`` words on, and from ``LEAST`` words on. Periods of up to ``SHORT`` words are found by comparing every
word with the one ``q`` places before. For longer ones, windows of several sizes each choose the word group with the
smallest hash. In a run, windows one period apart choose groups one period apart, and groups at least as long as the
period don't recur in between; so neighbouring equal choices give the period, and words are compared from there on in
both directions. Doubling the size from scale to scale covers every period.

Every text is searched whole, in memory that grows with the longest text.

Edge cases: NULL, empty and blank texts have no runs and collapse to an empty text. Repeated rows are treated alike.
Runs may overlap. Rows keep their doc_id, also a NULL one; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.textarrays import Texts, mix, slices

LEAST = 6
TIMES = 4
SHORT = 8
RUN = "struct<start:long,length:long,period:long>"


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of True."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _short_runs(words: np.ndarray, doc: np.ndarray) -> Iterator[np.ndarray]:
    for period in range(1, min(SHORT, len(words) - 1) + 1):
        start, end = _stretches((words[period:] == words[:-period]) & (doc[period:] == doc[:-period]))
        yield np.column_stack([start, end + period, np.full(len(start), period)])


def _window(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """The best of each ``size`` neighbours; ``size`` is a power of two."""
    step = 1
    while step < size:
        values = best(values[:-step], values[step:])
        step *= 2
    return values


def _seeds(words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and distances of equal neighbouring choices, for each scale; ``ends`` is where each word's text ends."""
    place = np.arange(len(words))
    length = ends - np.searchsorted(ends, ends)
    groups, size = words, 1
    while True:
        if size > SHORT:
            long_enough = length >= TIMES * (size // 2 + 1)
            groups, place, length = groups[long_enough], place[long_enough], length[long_enough]
        if len(groups) <= 2 * size:
            return
        if size > SHORT:
            width = size // 2
            smallest = np.pad(_window(groups, width, np.minimum), width - 1)
            chosen = np.flatnonzero((_window(smallest, width, np.maximum) == groups) & (place + size <= ends[place]))
            order = chosen[np.argsort(groups[chosen], kind="stable")]
            left, right = order[:-1], order[1:]
            distance = place[right] - place[left]
            found = (groups[left] == groups[right]) & (ends[place[left]] == ends[place[right]]) & (distance > width) & (distance <= size)
            at, distance = place[left[found]], distance[found]
            order = np.lexsort((at, distance))
            at, distance = at[order], distance[order]
            chained = (distance[1:] == distance[:-1]) & (at[1:] <= at[:-1] + size)
            first = np.append(True, ~chained)[: len(at)]
            yield at[first], distance[first]
        groups = np.append(mix(groups[:-size] * np.uint64(5) + groups[size:]), np.zeros(size, dtype=np.uint64))
        size *= 2


def _first_difference(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items are equal, comparing blocks that double in size."""
    done, step = 0, 64
    while done < len(a):
        differ = a[done : done + step] != b[done : done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 2 * step
    return len(a)


def _long_runs(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    for at, distance in _seeds(words, ends):
        found = []
        for p, q in zip(at.tolist(), distance.tolist()):
            low, high = starts[p], ends[p]
            after = _first_difference(words[p : high - q], words[p + q : high])
            before = _first_difference(words[low:p][::-1], words[low + q : p + q][::-1])
            found.append((p - before, p + q + after, q))
        yield np.array(found, dtype=np.int64).reshape(-1, 3)


def runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Start, end and period of every run, in order; ``bounds`` delimit the words of each text."""
    if len(words) < LEAST:
        return np.zeros((0, 3), dtype=np.int64)
    count = np.diff(bounds)
    doc = np.repeat(np.arange(len(count)), count)
    found = np.concatenate([*_short_runs(words, doc), *_long_runs(words, bounds[doc], bounds[doc + 1])])
    length = found[:, 1] - found[:, 0]
    found = found[length >= np.maximum(LEAST, TIMES * found[:, 2])]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    # A stretch also repeats at multiples of its smallest period.
    fresh = np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[: len(found)]
    found = found[fresh]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapse(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Runs, the text each is in, the first word of each text, and the texts with every run cut to one period."""
    start, end, bounds = texts.words()
    found = runs(texts.hasher()(start, end), bounds)
    change = np.zeros(len(start) + 1, dtype=np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    start, end = start[kept], end[kept]
    at = np.zeros(len(kept) + 1, dtype=np.int64)
    np.cumsum(end - start + 1, out=at[1:])
    take = np.repeat(start - at[:-1], np.diff(at)) + np.arange(at[-1])
    spaced = texts.data[np.minimum(take, len(texts.data) - 1)] if len(kept) else texts.data[:0]
    spaced[at[1:] - 1] = 0x20
    cuts = at[np.searchsorted(kept, bounds)]
    flat = spaced.tobytes()
    return found, np.searchsorted(bounds, found[:, 0], side="right") - 1, bounds, [flat[a : max(a, b - 1)] for a, b in zip(cuts[:-1], cuts[1:])]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, the runs of its text (start and length in words, and period) and the text without repetitions."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                found, doc, bounds, left = _collapse(texts)
                columns = [found[:, 0] - bounds[doc], found[:, 1] - found[:, 0], found[:, 2]]
                items = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
                cuts = np.searchsorted(doc, np.arange(len(texts) + 1))
                ids = batch.column("doc_id").slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), items), pa.array(left, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(search, f"doc_id long, runs array<{RUN}>, text string")
