"""Predict the language of a text by prediction by partial matching over its bytes.

Every language has a tree of byte contexts up to three bytes long. A byte that was seen after the
longest known context gets its share of the counts there; any other byte pays an escape, the number of
distinct followers among all counts, and is looked up one byte shorter, without the followers already
ruled out. The statistics are frozen after training, so each context's code lengths are computed once
into one table, and a text costs one lookup per byte for all languages together. The language
with the shortest code wins.

Before that, ASCII letters are lower-cased and every run of other ASCII characters becomes one blank.
The trees are learned from about ``docs_per_language`` whole texts per language, chosen by a hash.

Edge cases: NULL, empty or letterless texts are ``und`` with score 0. Languages with equally long codes
are taken in code point order. With nothing to learn from, every text is ``und``. Training rows without a
text or language are ignored; repeated rows count again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.textarrays import Texts, slices

ORDER = 3
SYMBOLS = 1 + 26 + 128
CODE = np.zeros(256, dtype=np.int64)
CODE[97:123] = CODE[65:91] = np.arange(1, 27)
CODE[128:] = np.arange(27, SYMBOLS)
DOCS_PER_LANGUAGE = 2_000
MIN_COUNT = 4


def symbols(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Symbol codes of the texts, each after ``ORDER`` blanks, and where each begins."""
    code = CODE[texts.data]
    doc = np.repeat(np.arange(len(texts)), np.diff(texts.at))
    keep = np.ones(len(code), dtype=bool)
    keep[1:] = (code[1:] > 0) | (code[:-1] > 0) | (doc[1:] != doc[:-1])
    kept = np.bincount(doc[keep], minlength=len(texts))
    at = np.concatenate([[0], np.cumsum(kept + ORDER)])
    out = np.zeros(at[-1], dtype=np.int64)
    out[np.arange(at[-1] - ORDER * len(texts)) + ORDER * (doc[keep] + 1)] = code[keep]
    return out, at


def _grams(code: np.ndarray) -> np.ndarray:
    """For each symbol from the ``ORDER``-th on, the number that it forms with the symbols before it."""
    n = len(code) - ORDER
    gram = np.zeros(max(n, 0), dtype=np.int64)
    for i in range(ORDER + 1):
        gram = gram * SYMBOLS + code[i : i + n]
    return gram


@dataclass
class Contexts:
    """``row[context]`` is the row of ``bits`` for the longest known end of a context; bits are by (row, symbol, language)."""

    languages: list[str]
    row: np.ndarray
    bits: np.ndarray

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Bits of each text in each language."""
        code, at = symbols(texts)
        gram = _grams(code)
        cost = self.bits[self.row[gram // SYMBOLS] * SYMBOLS + gram % SYMBOLS]
        position = np.arange(len(cost)) + ORDER
        cost[(position - at[np.searchsorted(at, position, side="right") - 1]) < ORDER] = 0
        total = np.zeros((len(cost) + 1, cost.shape[1]))
        np.cumsum(cost, axis=0, out=total[1:])
        ends = np.maximum(at - ORDER, 0)
        return total[ends[1:]] - total[ends[:-1]]


def learn(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> Contexts:
    """Count contexts in Spark over texts with a ``lang``; only the counts reach the driver."""
    rows = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("doc_id").alias("draw"))
    number = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    below = [F.when(F.col("lang") == lang, F.lit((1 << 30) * docs_per_language / n)) for lang, n in number.items()]
    chosen = rows.where(F.pmod("draw", F.lit(1 << 30)) < F.coalesce(*below, F.lit(0.0)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique():
                own = batch.filter(pa.compute.equal(batch.column("lang"), lang)).column("text")
                for texts in slices(own):
                    gram, n = np.unique(_grams(symbols(texts)[0]), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(gram), pa.string()), pa.array(gram), pa.array(n, pa.int64())], ["lang", "gram", "n"])

    counts = chosen.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counts.column("lang").to_pylist()))
    which = np.searchsorted(languages, counts.column("lang").to_pylist()) if languages else np.zeros(0, dtype=np.int64)
    return _tables(languages, which.astype(np.int64), counts.column("gram").to_numpy(), counts.column("n").to_numpy())


def _tables(languages: list[str], which: np.ndarray, gram: np.ndarray, n: np.ndarray) -> Contexts:
    """Code lengths of every symbol after each context of ``MIN_COUNT`` occurrences, shorter contexts first."""
    shape = (SYMBOLS, len(languages))
    chances = np.full((1, *shape), 1 / SYMBOLS, dtype=np.float32)
    row = np.zeros(1, dtype=np.int32)
    for order in range(ORDER + 1):
        suffix = SYMBOLS ** max(order - 1, 0)
        context = gram // SYMBOLS % SYMBOLS**order
        known = np.flatnonzero(np.bincount(context, n, SYMBOLS**order) >= (MIN_COUNT if order else 0))
        place = np.full(SYMBOLS**order, -1, dtype=np.int64)
        place[known] = np.arange(len(known))
        own = place[context] >= 0
        cell = (place[context[own]] * SYMBOLS + gram[own] % SYMBOLS) * len(languages) + which[own]
        count = np.bincount(cell, n[own], len(known) * SYMBOLS * len(languages)).astype(np.float32).reshape(len(known), *shape)
        lower = chances[row[known % suffix]]
        seen = count > 0
        rest = np.where(seen, 0, lower).sum(axis=1, keepdims=True)
        escape = np.where(rest > 0, seen.sum(axis=1, keepdims=True), 0)
        total = np.maximum(count.sum(axis=1, keepdims=True) + escape, 1)
        chance = np.where(seen, count, lower * (escape / np.where(rest > 0, rest, 1))) / total
        chance = np.where(seen.any(axis=1, keepdims=True), chance, lower).astype(np.float32)
        row = np.where(place >= 0, len(chances) + place, row[np.arange(SYMBOLS**order) % suffix]).astype(np.int32)
        chances = np.concatenate([chances, chance])
    return Contexts(languages, row, -np.log2(np.maximum(chances, 1e-12)).reshape(len(chances) * SYMBOLS, len(languages)))


def predict(docs: DataFrame, model: Contexts) -> DataFrame:
    """doc_id, lang_pred and score, the chance of that language among all learned ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, "und"], dtype=object)
        for batch in batches:
            best, score = [], []
            for texts in slices(batch.column("text")):
                pick, chance = np.full(len(texts), len(known.languages)), np.zeros(len(texts))
                has = _has_letter(texts)
                if known.languages and has.any():
                    bits = known.code_lengths(texts)
                    lead = np.exp2(bits.min(axis=1, keepdims=True) - bits)
                    pick, chance = np.where(has, bits.argmin(axis=1), pick), np.where(has, 1 / lead.sum(axis=1), 0)
                best.append(names[pick])
                score.append(chance)
            flat = lambda x: np.concatenate(x) if x else []
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(flat(best), pa.string()), pa.array(flat(score), pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(judge, "doc_id long, lang_pred string, score double")


def _has_letter(texts: Texts) -> np.ndarray:
    letters = np.concatenate([[0], np.cumsum((CODE[texts.data] > 0) & (texts.data < 128))])[texts.at]
    has = letters[1:] > letters[:-1]
    for i in np.flatnonzero(~has & (np.diff(texts.at) > 0)):
        has[i] = any(c.isalpha() for c in texts.data[texts.at[i] : texts.at[i + 1]].tobytes().decode(errors="ignore"))
    return has
