"""Text statistics and the quality verdict against plain counting."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from strata.llm import boosting, quality
from strata.llm.textstats import describe
from tests.llm.rows import documents, sentence, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside)


def test_counts_equal_plain_counting():
    rows = [text for _, text in texts(200)]
    found = describe(pa.array(rows, pa.string()))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert [tuple(int(found[k][i]) for k in names) for i in range(len(rows))] == [plain(x) for x in rows]


def test_quality_learns_from_labels_and_keeps_all_columns(spark):
    rows = texts(300)
    rows = [(lang, re.sub(" ", " %%% ", text) if i % 4 == 0 and lang else text) for i, (lang, text) in enumerate(rows)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, 0 if i % 4 == 0 else 1, 0) for i in range(0, 300, 2)] + [(5, None, 0), (None, 1, 0), (10_000, 1, 1)], "doc_id long, quality int, toxic int")
    model = quality.train(docs, labels)
    got = {r.doc_id: r for r in quality.judge(docs, model).collect()}
    assert len(got) == len(rows)
    for i, (_, text) in enumerate(rows):
        n, _, _, _, repeats = plain(text)
        assert got[i].base_failed == (n < 50 or 100 * repeats > 50 * n)
    judged = [i for i in range(1, 300, 1) if not got[i].base_failed]
    assert np.mean([got[i].kept == (i % 4 != 0) for i in judged]) > 0.97
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, r in got.items() if r.kept)


def test_without_labels_or_documents(spark):
    docs = documents(spark, [("en", sentence_of(60)), ("en", "short")])
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.kept for r in quality.judge(docs, quality.train(docs, none)).orderBy("doc_id").collect()] == [True, False]
    empty = docs.limit(0)
    assert quality.judge(empty, quality.train(empty, none)).count() == 0


def sentence_of(words: int) -> str:
    import random

    return sentence(random.Random(3), "en", words)


def test_constrained_feature_only_lowers_the_score():
    rng = np.random.default_rng(0)
    rows = rng.random((3000, 3))
    label = (rows[:, 0] + np.sin(12 * rows[:, 1]) + rng.normal(0, 0.3, 3000) < 0.6).astype(float)
    trees = boosting.fit(rows, label, np.array([-1, -1, 0]))
    grid = np.repeat(rng.random((50, 3)), 40, axis=0)
    for feature in (0, 1):
        moved = grid.copy()
        moved[:, feature] = np.tile(np.linspace(0, 1, 40), 50)
        assert (np.diff(trees.margin(moved).reshape(50, 40), axis=1) <= 1e-9).all()
    falling = (rows[:, 0] + rows[:, 1] + rng.normal(0, 0.1, 3000) < 1).astype(float)
    assert np.mean((boosting.fit(rows, falling, np.array([-1, -1, 0])).probability(rows) > 0.5) == falling) > 0.85
