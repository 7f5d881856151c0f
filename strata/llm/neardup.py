"""Group documents whose word shingles overlap by a Jaccard similarity of at least 0.8.

1. Each text becomes its set of five-word shingles (A-Z in lower case) and a signature of hashed darts,
   cut into bands. Texts with the same set are copies and go on as one representative.
2. Representatives that agree in a band share a bucket. Within a bucket the sets themselves are
   compared, so every link is exact; a pair at similarity 0.8 shares none of the bands once in 4,500 times,
   one at 0.9 once in 20 million. Large buckets are cut into blocks that share one member, so a large
   group of copies is connected at a cost that grows with its size, not with its pairs. Only members that
   this leaves outside the largest group of their bucket are then compared with all its blocks.
3. Linked documents form a class, found by contracting stars in Spark. The class id is its smallest
   document id.

Edge cases: a text of one to four words is a single shingle. A text without words is a class of its own.
Repeated rows share an id and thus a class. Rows with a NULL id are not compared and have no class. Other
columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.dartminhash import signatures
from strata.llm.idfilter import bitmap, hits, slot, without
from strata.llm.textarrays import LOWER, Texts, mix, run_sums, slices
from strata.session import stash

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4
BLOCK_SHINGLES = 1_000_000


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, and whose they are."""
    start, end, words = texts.words()
    word = texts.hasher(LOWER)(start, end)
    count = np.diff(words)
    doc = np.repeat(np.arange(len(texts)), count)
    short = (count > 0) & (count < WORDS)
    first = np.flatnonzero((np.arange(len(word)) + WORDS <= words[doc + 1]) | (short[doc] & (np.arange(len(word)) == words[doc])))
    value = np.zeros(len(first), dtype=np.uint64)
    for i in range(WORDS):
        at = first + i
        inside = at < words[doc[first] + 1]
        value = mix(value * np.uint64(31) + np.where(inside, word[np.minimum(at, len(word) - 1)], np.uint64(i)))
    owner = doc[first]
    keyed = value ^ mix(owner.astype(np.uint64) + np.uint64(1))
    _, once = np.unique(keyed, return_index=True)
    once.sort()
    return value[once], owner[once]


def _sum_hashes(value: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    total = np.concatenate([[np.uint64(0)], np.cumsum(value, dtype=np.uint64)])
    at = np.searchsorted(owner, np.arange(n + 1))
    return (total[at[1:]] - total[at[:-1]]).view(np.int64)


def signed(docs: DataFrame) -> DataFrame:
    """doc_id, size of the shingle set, two hashes of it, and the band values."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                value, owner = shingles(texts)
                n = len(texts)
                darts = signatures(value, np.ones(len(value)), owner, n, BANDS * ROWS).reshape(n, BANDS, ROWS)
                band = np.zeros((n, BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for i in range(ROWS):
                    band = mix(band * np.uint64(31) + darts[:, :, i])
                size = np.bincount(owner, minlength=n)
                keys = [_sum_hashes(mix(value + np.uint64(x)), owner, n) for x in (1, 2)]
                bands = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(band.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(texts.first, n), pa.array(size, pa.int64()), *map(pa.array, keys), bands], ["doc_id", "size", "k1", "k2", "bands"])

    ids = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return ids.mapInArrow(sign, "doc_id long, size long, k1 long, k2 long, bands array<long>")


def _buckets(ones: DataFrame) -> DataFrame:
    """bucket, its number of blocks, block, rep and size, for every bucket of more than one; buckets with the same members count once.

    The smallest id of a bucket is its hub and belongs to every block.
    """
    banded = ones.select("rep", "size", F.explode("bands").alias("bucket"))
    full = banded.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("shingles"), F.sum(F.shiftright(F.xxhash64("rep"), 20)).alias("members"), F.min("rep").alias("hub")
    )
    full = full.where("n > 1").groupBy("members", "n", "shingles", "hub").agg(F.min("bucket").alias("bucket"))
    placed = banded.join(full.select("bucket", "hub", _parts("shingles").alias("blocks")), "bucket")
    own = F.when(F.col("rep") == F.col("hub"), _all_parts("blocks")).otherwise(F.array(_part("blocks")))
    return placed.select("bucket", "blocks", F.explode(own).alias("block"), "rep", "size")


def _parts(shingles: str) -> Column:
    return F.ceil(F.col(shingles) / BLOCK_SHINGLES).cast("int")


def _part(parts: str) -> Column:
    return F.pmod(F.xxhash64("rep"), F.col(parts)).cast("int")


def _all_parts(parts: str) -> Column:
    return F.sequence(F.lit(0), F.col(parts) - 1)


def _strays(members: DataFrame, roots: DataFrame) -> DataFrame:
    """bucket, part, block and rep, such that a member outside the largest group of its bucket meets all others.

    Members are those of buckets with several blocks. The outsiders are cut into parts, and each part meets each block.
    """
    rooted = members.join(roots, F.col("rep") == F.col("node"), "left").select("bucket", "blocks", "block", "rep", "size", F.coalesce("root", "rep").alias("root"))
    rooted = stash(rooted, "bucket-members")
    groups = rooted.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("shingles"))
    main = groups.groupBy("bucket").agg(F.max(F.struct("n", "root", "shingles")).alias("main"), F.sum("shingles").alias("shingles"))
    main = main.select("bucket", F.col("main.root").alias("main"), (F.col("shingles") - F.col("main.shingles")).alias("outside")).where("outside > 0")
    placed = rooted.join(main.select("bucket", "main", _parts("outside").alias("parts")), "bucket")
    every = placed.select("bucket", F.explode(_all_parts("parts")).alias("part"), "block", "rep")
    outside = placed.where("root != main").select("bucket", "parts", "blocks", "rep").distinct()
    return stash(every.unionAll(outside.select("bucket", _part("parts"), F.explode(_all_parts("blocks")), "rep")), "strays")


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """rep and its shingles for the wanted ids, and for a few others that share a slot with one."""
    shared = bitmap(wanted)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(hits(shared.value, batch.column("slot").to_numpy())))
            for texts in slices(batch.column("text")):
                value, owner = shingles(texts)
                at = np.searchsorted(owner, np.arange(len(texts) + 1))
                short = value.astype(np.uint32)
                sets = [np.unique(short[a:b]).tobytes() for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("rep").slice(texts.first, len(texts)), pa.array(sets, pa.binary())], ["rep", "set"])

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("rep"), "text", slot(docs["doc_id"]).alias("slot"))
    return texts.mapInArrow(measure, "rep long, set binary")


def links(ids: np.ndarray, sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Enough links between similar sets to connect all that are connected.

    A set is compared with all others at once. Once every set that was not compared yet belongs to one
    group, no further comparison can connect anything.
    """
    size = np.array([len(x) for x in sets])
    bounds = np.concatenate([[0], np.cumsum(size)])
    names, flat, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    central = run_sums(often[flat], bounds) / np.maximum(size, 1)
    group, left, found = np.arange(len(ids)), np.ones(len(ids), dtype=bool), []
    at = int(np.argmax(central))
    while True:
        present = np.zeros(len(names), dtype=np.int8)
        present[flat[bounds[at] : bounds[at + 1]]] = 1
        shared = run_sums(present[flat], bounds)
        near = (shared >= similarity * (size[at] + size - shared) - 1e-9) & (group != group[at])
        for other in np.unique(group[near], return_index=True)[1]:
            found.append((int(ids[at]), int(ids[np.flatnonzero(near)[other]])))
        group[np.isin(group, group[near])] = group[at]
        left[at] = False
        sizes = np.bincount(group[left], minlength=len(ids))
        rest = np.flatnonzero(left & (group != np.argmax(sizes)))
        if not len(rest):
            return found
        at = int(rest[np.argmax(central[rest])])


def _links_within(groups: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of similar representatives that connect whatever is connected within a (bucket, part, block)."""
    sets = groups.join(_shingle_sets(docs, groups.select("rep")), "rep")

    def compare(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table.column("rep").to_numpy(), return_index=True)
        sets = table.column("set").to_pylist()
        found = links(ids, [np.frombuffer(sets[i], dtype=np.uint32) for i in first], similarity)
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})

    return sets.groupBy("bucket", "part", "block").applyInArrow(compare, "a long, b long")


def near_duplicate_roots(ones: DataFrame, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """node and root, the smallest representative it is connected with, for every one connected with a smaller one."""
    members = stash(_buckets(ones), "near-duplicate-buckets")
    roots = components(_links_within(members.withColumn("part", F.lit(0)), docs, similarity))
    split = members.where("blocks > 1")
    if split.isEmpty():
        return roots
    strays = _strays(split, roots)
    if strays.isEmpty():
        return roots
    return components(roots.toDF("a", "b").unionAll(_links_within(strays, docs, similarity)))


def components(edges: DataFrame) -> DataFrame:
    """node and root, the smallest node it is connected with, for every node of ``edges`` (a, b).

    Each round ties every node's larger neighbours to its smallest one, then its smaller ones likewise;
    it ends when nothing changes.
    """
    edges = stash(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while (state := edges.agg(F.count(F.lit(1)), F.sum(F.shiftright(F.xxhash64("a", "b"), 20))).first()) != before:
        before = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stash(small.unionAll(least.select("a", F.col("low").alias("b"))).where("a != b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id and class_id, the smallest id among all documents connected with it."""
    every = stash(signed(docs), "signatures")
    worded = every.where("size > 0")
    ones = worded.groupBy("k1", "k2").agg(F.min(F.struct("doc_id", "size", "bands")).alias("one"))
    ones = stash(ones.select("k1", "k2", F.col("one.doc_id").alias("rep"), "one.size", "one.bands"), "representatives")
    roots = near_duplicate_roots(ones, docs, similarity)
    named = ones.select("k1", "k2", "rep").join(roots, F.col("rep") == F.col("node"), "left").select("k1", "k2", F.coalesce("root", "rep").alias("class_id"))
    classes = worded.select("doc_id", "k1", "k2").join(named, ["k1", "k2"]).select("doc_id", "class_id")
    return classes.unionAll(every.where("size = 0").select("doc_id", F.col("doc_id").alias("class_id")))


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Of every class the document with the smallest id, with all its columns."""
    copies = near_duplicate_classes(docs, similarity).where("doc_id != class_id").select("doc_id")
    return without(docs, stash(copies, "copies"))
