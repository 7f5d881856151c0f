"""Phrase mining and run detection against plain counting and comparing."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from strata.llm import periods, phrases
from strata.llm.textarrays import mix
from tests.llm.rows import ODD, documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_phrases(rows: list[tuple[str | None, str | None]], least: int, top: int) -> set[tuple]:
    times, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            times.update((lang, tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    often = {key: a for key, a in times.items() if a >= least and len(key[1]) > 1}
    covered = {(lang, words[i : i + k]) for (lang, words), a in often.items() for k in range(2, len(words)) for i in range(len(words) - k + 1) if 100 * a >= 80 * times[lang, words[i : i + k]]}
    ranked = defaultdict(list)
    for (lang, words), a in often.items():
        if (lang, words) not in covered:
            parts = lambda k: (times[lang, words[:k]], times[lang, words[k:]])
            score, cut = min((2_000_000 * a // sum(parts(k)), k) for k in range(1, len(words)))
            ranked[lang].append((-score, -a, " ".join(words).encode(), *parts(cut)))
    return {(lang, i, name.decode(), -a, left, right, total[lang], -score) for lang, found in ranked.items() for i, (score, a, name, left, right) in enumerate(sorted(found)[:top], 1)}


def some_prose(seed: int, n: int = 150) -> list[tuple[str | None, str | None]]:
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(12)] + ["É", "中文", "Zoo", "new york", "once upon a time", "a b c d e"]
    return [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ". ", ",", "\n"]) for _ in range(rng.randint(0, 80)))) for _ in range(n)]


def test_phrases_equal_plain_counting(spark):
    rows = some_prose(1) + [(None, x) for x in ODD] + [("en", "same text twice over. " * 3)] * 4
    for least, top in [(5, 2000), (12, 7)]:
        got = phrases.mine(documents(spark, rows), least=least, top=top).collect()
        want = plain_phrases(rows, least, top)
        assert len(got) == len(want) > 10
        assert {tuple(r) for r in got} == want


def test_blocks_lose_no_phrase(monkeypatch):
    words = np.random.default_rng(1).integers(0, 5, 400)
    rows = pa.RecordBatch.from_arrays([pa.array([words[:150].tolist(), [], words[150:].tolist() + [0]])], ["words"])
    flat = [*words.tolist(), 0]
    for block in (7, 64, 10_000):
        monkeypatch.setattr(phrases, "BLOCK", block)
        found = Counter()
        for part in phrases._count_groups(3, None)(iter([rows])):
            found.update({tuple(r.values())[:3]: r["n"] for r in part.to_pylist()})
        assert found == Counter(tuple(flat[i : i + 3]) for i in range(len(flat) - 2) if all(flat[i : i + 3]))


def test_no_documents(spark):
    assert phrases.mine(documents(spark, some_prose(2, 3)).limit(0)).count() == 0


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, end and period of every run, by comparing all words at all distances."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - period:
            j = i
            while j < len(words) - period and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(6, 4 * period):
                found.setdefault((i, j + period), period)
            i = j + 1
    return sorted(((start, end, period) for (start, end), period in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random) -> list[int]:
    """Made-up words in which stretches of many periods follow and overlap each other."""
    letters, words = rng.choice([1, 2, 3, 8, 50]), []
    for _ in range(rng.randint(0, 5)):
        unit = [rng.randrange(letters) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 32, 33, 64, 65]))]
        words += (unit * 7)[: int(len(unit) * rng.uniform(0.5, 6))]
    return words


def test_runs_equal_comparing_all_words():
    rng, total = random.Random(3), 0
    for _ in range(150):
        texts = [repetitive(rng) for _ in range(rng.randint(1, 12))]
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in texts])]).astype(np.int64)
        got = periods.runs(mix(np.array([x for text in texts for x in text], dtype=np.uint64) + np.uint64(9)), bounds)
        want = [(start + at, end + at, period) for at, text in zip(bounds.tolist(), texts) for start, end, period in plain_runs(text)]
        assert [tuple(r) for r in got.tolist()] == want
        total += len(want)
    assert total > 1000


def test_collapsed_texts(spark):
    rng = random.Random(4)
    rows = [(None, rng.choice([" ", "\n", " \t "]).join(map(str, repetitive(rng)))) for _ in range(60)] + [(None, x) for x in ODD]
    got = {r.doc_id: r for r in periods.collapse_runs(documents(spark, rows)).collect()}
    assert len(got) == len(rows)
    for i, (_, text) in enumerate(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = [(0, len(words), 1)] if len(words) == 30_000 else plain_runs(words)
        lost = {i for start, end, period in want for i in range(start + period, end)}
        assert [(r.start, r.start + r.length, r.period) for r in got[i].runs] == want
        assert got[i].text == " ".join(w for i, w in enumerate(words) if i not in lost)
    assert periods.collapse_runs(documents(spark, rows).limit(0)).count() == 0
