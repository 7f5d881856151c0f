"""Find documents that hold a benchmark item, small edits included.

Both sides are compared in a plain form: letters of every script without case, ASCII punctuation
dropped, blanks reduced to one. An item may differ by one edit for every ``CHARS_PER_EDIT`` characters after the first
so many. It is cut into one piece more than it may have edits, so at least one piece of every occurrence is intact;
one automaton over all pieces finds those, and bit-parallel edit distance checks the text around
each hit. Items are taken in blocks of bounded size, so the automaton has a bounded size however large
the benchmark is; each block scans the documents once, with no shuffle.

Edge cases: items of fewer than ``MIN_CHARS`` plain characters must occur exactly and between word
boundaries; items without any letter or digit are skipped; equal items are all reported. NULL or empty texts hold nothing. A document is reported
once per item, with the fewest edits of any place where it occurs.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHARS_PER_EDIT = 16
MIN_CHARS = 30
BLOCK_CHARS = 1_000_000


def plain(text: str) -> str:
    return b" ".join(text.casefold().encode().translate(None, string.punctuation.encode()).split()).decode()


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """Cut into ``budget + 1`` pieces of nearly equal length, each with its offset."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def edit_distance_within(item: str, text: str) -> int:
    """Fewest edits that turn ``item`` into some part of ``text``; one step per character of the text."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best = score
    for c in text:
        match = masks.get(c, 0)
        same = (((match & up) + up) ^ up) | match
        rise, fall = down | (full & ~(same | up)), up & same
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        match |= down
        up, down = fall | (full & ~(match | rise)), rise & match
        best = min(best, score)
    return best


class Matcher:
    """Finds the items of one block in plain texts."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.items = [(key, text, max(0, len(text) // CHARS_PER_EDIT - 1)) for key, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for i, (_, text, budget) in enumerate(self.items):
            for at, piece in pieces(text, budget):
                places.setdefault(piece, []).append((i, at))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """Item id to fewest edits, for the items that occur in the text."""
        found: dict[int, int] = {}
        seen: dict[int, int] = {}
        for end, (length, where) in self.automaton.iter(text):
            for i, at in where:
                key, item, budget = self.items[i]
                start = end + 1 - length - at
                if found.get(i) == 0 or (i in seen and abs(start - seen[i]) <= budget):
                    continue
                if len(item) < MIN_CHARS:
                    if text[max(0, start - 1) : start] in ("", " ") and text[end + 1 : end + 2] in ("", " "):
                        found[i] = 0
                    continue
                seen[i] = start
                around = text[max(0, start - 2 * budget) : start + len(item) + 3 * budget]
                edits = 0 if item in around else edit_distance_within(item, around)
                if edits <= budget:
                    found[i] = min(edits, found.get(i, edits))
        return {self.items[i][0]: edits for i, edits in found.items()}


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The items in plain form, about ``block_chars`` characters at a time."""
    block, size = [], 0
    for row in benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").toLocalIterator():
        item = plain(row.text)
        if not item:
            continue
        if size > block_chars:
            yield block
            block, size = [], 0
        block.append((row.item_id, item))
        size += len(item)
    if block:
        yield block


def find_items(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """doc_id, item_id and edits for every document that holds an item."""
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, edits int"

    def scan(block: list[tuple[int, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(shared.value)
            for batch in batches:
                rows = [(doc.as_py(), *hit) for doc, text in zip(batch.column("doc_id"), batch.column("text")) for hit in matcher.find(plain(text.as_py())).items()]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int32()))], ["doc_id", "item_id", "edits"])

        return texts.mapInArrow(find, schema)

    return reduce(DataFrame.unionAll, map(scan, _blocks(benchmark, block_chars)), docs.sparkSession.createDataFrame([], schema))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents that hold no item, with all their columns; no shuffle."""

    def clean_of(docs: DataFrame, block: list[tuple[int, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(shared.value)
            for batch in batches:
                yield batch.filter(pa.array([not matcher.find(plain(text.as_py() or "")) for text in batch.column("text")], pa.bool_()))

        return docs.mapInArrow(select, docs.schema)

    return reduce(clean_of, _blocks(benchmark, block_chars), docs)
