"""Turn documents into packed rows of token ids for training.

Texts are encoded with a public byte-level vocabulary given as a rank file, each ends with the first
free id. Documents of more than a row's length are split without loss: full rows first, the remainder is
packed like any short document. Best-fit decreasing takes the longest segment first and puts it where
the least room is left over; a segment tree over free capacities finds that row.

A packed row has
- ``token_ids``: little-endian unsigned 16-bit ids (32-bit for vocabularies beyond 65,536), padded with the end id;
- ``segment_ends``: cumulative segment lengths, from 0 to the number of ids before the padding;
- ``position_starts``: for each segment the position in its document at which its positions start again;
- ``doc_ids``: the document of each segment.

Packing works on groups of about ``GROUP_IDS`` ids within a task, so memory does not grow with the
partition.

Edge cases: a NULL or empty text is a document of its end id alone; repeated rows are packed each; a NULL
id stays NULL. Other columns are not read. An empty table gives no rows.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.textarrays import Texts, slices

ROW_IDS = 2048
GROUP_IDS = 1 << 21
CACHE_ENTRIES = 200_000
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WIDE_SPACES = [b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", *(bytes([0xE2, 0x80, x]) for x in [*range(0x80, 0x8B), 0xA8, 0xA9, 0xAF]), b"\xe2\x81\x9f", b"\xe3\x80\x80"]


class Encoder:
    """Encodes whole texts, each distinct piece between blanks only once.

    The pattern never joins a word with anything but one blank before it, so pieces cut there have the
    ids that they have in the whole text. Texts with blanks outside ASCII are encoded whole.
    """

    def __init__(self, ranks: bytes) -> None:
        table = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.end = len(table)
        self.known: dict[int, list[int]] = {}

    def ids(self, texts: Texts) -> list[np.ndarray]:
        """The ids of each document with the end id."""
        start, end, inside = _pieces(texts)
        keys, first, place = np.unique(texts.hasher()(start, end), return_index=True, return_inverse=True)
        known, encode, raw = self.known, self.encoding.encode_ordinary, texts.data.tobytes()
        if len(known) > CACHE_ENTRIES:
            known.clear()
        found = []
        for key, a, b in zip(keys.tolist(), start[first].tolist(), end[first].tolist()):
            ids = known.get(key)
            if ids is None:
                ids = known[key] = encode(raw[a:b].decode(errors="replace"))
            found.append(ids)
        length = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.int32, int(length.sum()))
        at = np.cumsum(length) - length
        each = length[place]
        bounds = np.concatenate([[0], np.cumsum(each)])
        out = flat[np.repeat(at[place] - bounds[:-1], each) + np.arange(bounds[-1])]
        cuts = bounds[inside]
        whole = [np.append(out[a:b], np.int32(self.end)) for a, b in zip(cuts, cuts[1:])]
        if (texts.data > 0xC1).any() and any(x in raw for x in WIDE_SPACES):
            for i, (a, b) in enumerate(zip(texts.at, texts.at[1:])):
                if any(x in raw[a:b] for x in WIDE_SPACES):
                    whole[i] = np.array([*encode(raw[a:b].decode(errors="replace")), self.end], dtype=np.int32)
        return whole


def _pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with one blank before them, and the runs of white space between, in order; and each document's bounds."""
    start, end, words = texts.words()
    doc = np.repeat(np.arange(len(texts)), np.diff(words))
    previous = np.concatenate([[0], end[:-1]])[: len(start)]
    previous = np.maximum(previous, texts.at[doc])
    gap = start - previous
    joined = (gap > 0) & (texts.data[np.maximum(start - 1, 0)] == 0x20)
    single = (gap > 0) & ~joined
    run = gap > 1
    last = np.where(np.diff(words) > 0, np.concatenate([end, [0]])[words[1:] - 1], texts.at[:-1])
    tail = last < texts.at[1:]
    starts = np.concatenate([start - joined, start[single] - 1, previous[run], last[tail]])
    ends = np.concatenate([end, start[single], start[run] - 1, texts.at[1:][tail]])
    order = np.argsort(starts, kind="stable")
    return starts[order], ends[order], np.searchsorted(starts[order], texts.at)


class FreeRows:
    """Open rows by free capacity; a segment tree finds the smallest capacity that is large enough."""

    def __init__(self, most: int) -> None:
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def add(self, row: int, free: int) -> None:
        self.rows.setdefault(free, []).append(row)
        self._change(free, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the row with the least free capacity of at least ``size``, and that capacity."""
        node = self.leaves + size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.count[2 * node])
        free = node - self.leaves
        self._change(free, -1)
        return self.rows[free].pop(), free

    def _change(self, free: int, by: int) -> None:
        node = self.leaves + free
        while node:
            self.count[node] += by
            node >>= 1


def pack(lengths: list[int], row_ids: int) -> list[list[tuple[int, int, int]]]:
    """Rows of segments (document, first position, length) for documents of these lengths."""
    rows, rest = [], []
    for i, n in enumerate(lengths):
        rows += [[(i, at, row_ids)] for at in range(0, n - row_ids + 1, row_ids)]
        if n % row_ids:
            rest.append((n % row_ids, i))
    free = FreeRows(row_ids)
    for size, i in sorted(rest, key=lambda x: (-x[0], x[1])):
        row, room = free.take(size) or (len(rows), row_ids)
        if row == len(rows):
            rows.append([])
        rows[row].append((i, lengths[i] - size, size))
        if room > size:
            free.add(row, room - size)
    return rows


def packed_rows(docs: DataFrame, rank_file: str | None = None, row_ids: int = ROW_IDS, group_ids: int = GROUP_IDS) -> DataFrame:
    """Encode and pack every document. The rank file defaults to the one in the folder ``TOKENIZER_DIR`` names."""
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        kind = "<u2" if encoder.end < 1 << 16 else "<u4"
        names, ids, size = [], [], 0

        def rows() -> pa.RecordBatch:
            packed = pack([len(x) for x in ids], row_ids)
            matrix = np.full((len(packed), row_ids), encoder.end, dtype=kind)
            for row, segments in zip(matrix, packed):
                filled = np.concatenate([ids[i][at : at + n] for i, at, n in segments])
                row[: len(filled)] = filled
            columns = [
                pa.array([x.tobytes() for x in matrix], pa.binary()),
                pa.array([np.cumsum([0, *(n for _, _, n in x)]) for x in packed], pa.list_(pa.int32())),
                pa.array([[at for _, at, _ in x] for x in packed], pa.list_(pa.int32())),
                pa.array([[names[i] for i, _, _ in x] for x in packed], pa.list_(pa.int64())),
            ]
            return pa.RecordBatch.from_arrays(columns, ["token_ids", "segment_ends", "position_starts", "doc_ids"])

        for batch in batches:
            keys = batch.column("doc_id").to_pylist()
            for texts in slices(batch.column("text"), 1 << 20):
                ids += encoder.ids(texts)
                names += keys[texts.first : texts.first + len(texts)]
                size = sum(map(len, ids[-len(texts) :])) + size
                if size >= group_ids:
                    yield rows()
                    names, ids, size = [], [], 0
        if ids:
            yield rows()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(encode, "token_ids binary, segment_ends array<int>, position_starts array<int>, doc_ids array<long>")
