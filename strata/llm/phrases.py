"""Mine phrases that occur often and hold together, by joining sorted occurrences of words.

Texts are cut into pieces at punctuation and line ends, and pieces into words. The occurrences of frequent
words are stored once, in the order of the text. A phrase of ``k`` words is found where two frequent phrases of
``k - 1`` words lie one position apart in the same piece; occurrences are joined by position, counted in blocks
and summed by Spark, and only phrases with enough occurrences are extended further. A bitmap of fixed size tells
tasks which shorter phrases are frequent; its chance hits cost time only, because sums are exact.

A phrase scores by how often it occurs against how often its two parts do, at the cut where that is lowest. It is
left out when a longer frequent phrase accounts for nearly all of its occurrences. Words and phrases are compared
by 64-bit hashes. Counts are kept per language.

Edge cases: NULL text is empty; a NULL language is ``und``. Repeated rows count again. Ties in the ranking are
broken by count and then by the phrase's bytes. An empty table has no phrases. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.idfilter import BITS, hits, marked
from strata.llm.textarrays import LOWER, SPACE, Texts, mix, slices, strings
from strata.session import stash

LEAST = 30
LONGEST = 4
TOP = 2000
SCALE = 2_000_000
#: A longer phrase with this share (in percent) of a phrase's occurrences replaces it.
COVERED = 80
BLOCK = 1 << 19
#: The dictionary of a stored column may hold this many bytes: word hashes repeat a lot.
DICTIONARY = {"parquet.dictionary.page.size": str(16 << 20)}

ENDS_PIECE = np.zeros(256, dtype=bool)
ENDS_PIECE[list(b".,;:!?\n\v\f\r")] = True
GAPS = ENDS_PIECE | SPACE


def _hashes(texts: Texts, salt: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word, never 0, and the document it is in; ``salt`` tells languages apart."""
    start, end, bounds = texts.words(GAPS)
    doc = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return start, end, np.maximum(mix(texts.hasher(LOWER)(start, end) ^ salt[doc]), np.uint64(1)), doc


def _salts(batch: pa.RecordBatch) -> np.ndarray:
    return mix(batch.column("salt").to_numpy(zero_copy_only=False).view(np.uint64))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their language and count, summed over blocks of text."""
    held: list[pa.Table] = []
    for batch in batches:
        salt = _salts(batch)
        for texts in slices(batch.column("text")):
            start, end, key, doc = _hashes(texts, salt[texts.first : texts.first + len(texts)])
            key, at, n = np.unique(key, return_index=True, return_counts=True)
            words = strings(LOWER[texts.data], start[at], end[at])
            langs = batch.column("lang").take(pa.array(texts.first + doc[at]))
            held.append(pa.table({"w1": key.view(np.int64), "lang": langs, "word": words, "n": n.astype(np.int64)}))
            if sum(map(len, held)) >= BLOCK:
                yield from _summed(held)
                held = []
    yield from _summed(held)


def _summed(held: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    if held:
        table = pa.concat_tables(held)
        _, at, same = np.unique(table.column("w1").to_numpy(), return_index=True, return_inverse=True)
        n = np.bincount(same, weights=table.column("n").to_numpy(), minlength=len(at)).astype(np.int64)
        yield from table.take(pa.array(at)).set_column(3, "n", pa.array(n)).combine_chunks().to_batches()


def _store_occurrences(frequent: Broadcast[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each text as the hashes of its words in order; 0 stands for a rare word and for the end of a piece."""

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            salt = _salts(batch)
            for texts in slices(batch.column("text")):
                start, _, key, doc = _hashes(texts, salt[texts.first : texts.first + len(texts)])
                if not len(key):
                    continue
                ends = np.cumsum(ENDS_PIECE[texts.data])[start]
                last = np.append((doc[1:] != doc[:-1]) | (ends[1:] != ends[:-1]), True)
                row = np.zeros(len(key) + last.sum(), dtype=np.uint64)
                place = np.arange(len(key)) + np.cumsum(last) - last
                row[place] = np.where(hits(frequent.value, _slots(key)), key, np.uint64(0))
                cuts = np.append(place[np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))], len(row))
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(row.view(np.int64)))], ["words"])

    return store


def _slots(key: np.ndarray) -> np.ndarray:
    return (key & np.uint64(BITS - 1)).astype(np.int64)


def _joined(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each position on."""
    n = len(words) - size + 1
    key = words[:n]
    for i in range(1, size):
        key = mix(key * np.uint64(5) + words[i : n + i])
    return key


def _count_groups(size: int, shorter: Broadcast[np.ndarray] | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Phrases of ``size`` words whose two parts of one word less are frequent, counted in blocks of occurrences."""
    names = [f"w{i + 1}" for i in range(size)] + ["n"]

    def count(words: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(words) < size:
            return
        n = len(words) - size + 1
        found = np.ones(n, dtype=bool)
        for i in range(size):
            found &= words[i : n + i] != 0
        if shorter is not None:
            frequent = hits(shorter.value, _slots(_joined(words, size - 1)))
            found &= frequent[:-1] & frequent[1:]
        at = np.flatnonzero(found)
        _, first, times = np.unique(_joined(words, size)[at], return_index=True, return_counts=True)
        columns = [pa.array(words[at[first] + i].view(np.int64)) for i in range(size)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(times.astype(np.int64))], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("words").flatten().to_numpy().view(np.uint64)
            for at in range(0, len(words), BLOCK):
                yield from count(words[at : at + BLOCK + size - 1])

    return run


def _bitmap(groups: DataFrame) -> Broadcast[np.ndarray]:
    """The phrases in the columns w1, w2, ... as a bitmap of fixed size."""

    def slot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [c.to_numpy().view(np.uint64) for c in batch.columns]
            key = words[0]
            for other in words[1:]:
                key = mix(key * np.uint64(5) + other)
            yield pa.RecordBatch.from_arrays([pa.array(_slots(key))], ["slot"])

    return marked(groups.mapInArrow(slot, "slot long"))


def _names(size: int) -> list[str]:
    return [f"w{i + 1}" for i in range(size)]


def mine(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The best ``top`` phrases of 2 to ``longest`` words per language, each with at least ``least`` occurrences.

    Columns: lang, rank, phrase, a (occurrences), l and r (those of its parts), n (words of the language), score.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("salt"))
    counted = texts.mapInArrow(_count_words, "w1 long, lang string, word string, n long")
    vocabulary = stash(counted.groupBy("w1", "lang", "word").agg(F.sum("n").alias("a")), "vocabulary")
    totals = vocabulary.groupBy("lang").agg(F.sum("a").alias("n"))
    words = vocabulary.where(F.col("a") >= least)

    shorter = _bitmap(words.select("w1"))
    occurrences = stash(texts.select("text", "salt").mapInArrow(_store_occurrences(shorter), "words array<long>"), "occurrences", DICTIONARY)
    supports = words.select(F.array("w1").alias("words"), "a")
    shorter = None
    for size in range(2, longest + 1):
        names = _names(size)
        counted = occurrences.mapInArrow(_count_groups(size, shorter), ", ".join(f"{x} long" for x in [*names, "n"]))
        groups = stash(counted.groupBy(*names).agg(F.sum("n").alias("a")).where(F.col("a") >= least), f"phrases-{size}")
        supports = supports.unionAll(groups.select(F.array(*names).alias("words"), "a"))
        if size < longest:
            shorter = _bitmap(groups.select(*names))
    return _ranked(_scored(_uncovered(supports), supports), words, top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _uncovered(supports: DataFrame) -> DataFrame:
    """Phrases of which no longer one has nearly all occurrences."""
    phrases = supports.where(F.size("words") > 1)
    parts = phrases.where(F.size("words") > 2).select("a", "words", F.explode(F.expr("sequence(2, size(words) - 1)")).alias("size"))
    parts = parts.select("a", F.explode(F.expr("transform(sequence(1, size(words) - size + 1), i -> slice(words, i, size))")).alias("words"))
    longer = parts.groupBy("words").agg(F.max("a").alias("longer"))
    joined = phrases.join(longer, "words", "left")
    covered = F.expr(f"100 * cast(longer as decimal(20, 0)) >= {COVERED} * cast(a as decimal(20, 0))")
    return joined.where(F.col("longer").isNull() | ~covered).select("words", "a")


def _scored(phrases: DataFrame, supports: DataFrame) -> DataFrame:
    """Each phrase with its lowest score over all cuts into two parts, and the counts of those parts."""
    cuts = phrases.select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut"))
    cuts = cuts.select("*", F.expr("slice(words, 1, cut)").alias("head"), F.expr("slice(words, cut + 1, size(words))").alias("tail"))
    heads, tails = supports.toDF("head", "l"), supports.toDF("tail", "r")
    score = F.expr(f"(cast(a as decimal(20, 0)) * {SCALE}) div (cast(l as decimal(20, 0)) + r)")
    found = cuts.join(heads, "head").join(tails, "tail").select("words", "a", F.struct(score.alias("score"), "cut", "l", "r").alias("best"))
    return found.groupBy("words", "a").agg(F.min("best").alias("best")).select("words", "a", "best.score", "best.l", "best.r")


def _ranked(scored: DataFrame, words: DataFrame, top: int) -> DataFrame:
    """The first phrases of every language, spelled out. Slices of a language are ranked before the language is."""
    spelled = scored.select("*", F.posexplode("words").alias("at", "w1")).join(words.select("w1", "lang", "word"), "w1")
    spelled = spelled.groupBy("words", "a", "l", "r", "score").agg(F.min("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelling"))
    phrases = spelled.select("lang", "a", "l", "r", "score", F.array_join("spelling.word", " ").alias("phrase"), F.pmod(F.xxhash64("words"), F.lit(64)).alias("slice"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    first = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top)
