"""Mixing, line dedup and decontamination against plain versions on made-up documents."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from strata.llm import decontaminate, linededup, mixing, quality
from tests.llm.rows import documents, sentence, texts
from tests.llm.test_statistics import WORD


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    full: set[str | None] = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        share = sum(weight[s] for s in order if s not in full)
        target = {s: 3.0 * sizes[s] if s in full else rest * weight[s] / share for s in order}
        over = {s for s in order if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("names", [["a", "b", "c", None], ["a", "b", "c", "d", "e", "f", "empty", None]])
def test_mix_meets_the_targets(spark, names):
    rng = random.Random(len(names))
    rows = [(i, source, 0 if source == "empty" else rng.randint(0, 200), rng.choice([0.1, 1.0])) for i, source in enumerate(rng.choices(names, [2 ** -k for k in range(len(names))], k=3000))]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long, weight double")).collect()
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r.size)
        assert 0 <= r.taken <= 3 * r.size
    want = plain_targets(dict(sizes))
    assert len(got) == len(rows)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for source in sizes:
        assert abs(taken[source] - want[source]) <= longest[source]


def test_sources_that_are_full_at_the_same_level(spark):
    """Ties in limit per weight, with a NULL source among them, in every order of the names."""
    for sizes in ({"a": 10, None: 20}, {"a": 10, "b": 20, None: 30}, {"a": 30, "b": 60, "c": 10, None: 30}, {"a": 5, "b": 10, "c": 500, "d": 5, None: 10}):
        rows = [(i, source, size, 1.0) for i, (source, size) in enumerate(sizes.items())]
        got = mixing.targets(spark.createDataFrame(rows, "doc_id long, source string, size long, weight double")).collect()
        assert {r.source: r.target for r in got} == pytest.approx(plain_targets(sizes))


def test_slices_of_the_key_change_nothing(spark, monkeypatch):
    rows = [(i, "a" if i % 3 else None, i % 50, 1.0 if i % 5 else 0.1) for i in range(2000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long, weight double")
    whole = {r.doc_id: r.taken for r in mixing.mix(sized).collect()}
    monkeypatch.setattr(mixing, "SLICE_ROWS", 37)
    assert {r.doc_id: r.taken for r in mixing.mix(sized).collect()} == whole


def test_better_documents_are_drawn_more_often(spark):
    rows = [(i, "a" if i < 4000 else "b", 10, 1.0 if i % 2 else 0.2) for i in range(4400)]
    got = [r for r in mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long, weight double"), (1, 3)).collect() if r.source == "a"]
    good, poor = (sum(r.taken for r in got if r.weight == w) for w in (1.0, 0.2))
    assert good > 1.3 * poor


def test_mixed_documents_come_whole_and_repeated(spark):
    docs = documents(spark, texts())
    sized = {r.doc_id: r for r in mixing.mix(mixing.sizes(docs)).collect()}
    assert {i: r.size for i, r in sized.items()} == {r.doc_id: len(WORD.findall(r.text or "")) for r in docs.collect()}
    mixed = mixing.repeat_documents(docs)
    assert mixed.columns == docs.columns
    copies = defaultdict(int)
    for r in mixed.collect():
        copies[r.doc_id] += 1
    assert copies == {i: r.taken // r.size for i, r in sized.items() if r.taken}
    assert mixing.repeat_documents(docs.limit(0)).count() == 0
    trees = quality.train(docs, spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int"))
    weighed = mixing.sizes(docs, trees)
    scores = {r.doc_id: r.quality_score for r in quality.judge(docs, trees).collect()}
    assert {r.doc_id: r.weight for r in weighed.collect()} == {i: max(p, mixing.LEAST_WEIGHT) for i, p in scores.items()}
    taken = {r.doc_id: r.taken // r.size for r in mixing.mix(weighed).collect() if r.taken}
    assert Counter(r.doc_id for r in mixing.repeat_documents(docs, trees).collect()) == taken


def plain_lines(rows: list[str | None]) -> dict[int, tuple[str, int, int]]:
    key = lambda line: line.strip(" \t\n\v\f\r").translate(str.maketrans(linededup.UPPER, linededup.LOWER))
    where = defaultdict(set)
    for i, text in enumerate(rows):
        for line in (text or "").split("\n"):
            where[key(line)].add(i)
    out = {}
    for i, text in enumerate(rows):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(where[key(x)]) < 2 or min(where[key(x)]) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_repeated_lines_stay_in_the_first_document(spark):
    rng = random.Random(5)
    common = [sentence(rng, "en", 6) for _ in range(8)] + ["short", "ÀÉ wide line"]
    rows = [text for _, text in texts(30)]
    rows += ["\n".join(rng.choice([x, x.upper(), f" {x}\t", sentence(rng, "de", 5)]) for x in rng.choices(common, k=5)) for _ in range(60)]
    docs = documents(spark, [(None, x) for x in rows])
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in linededup.drop_repeated_lines(docs).collect()} == plain_lines(rows)
    assert linededup.drop_repeated_lines(docs.limit(0)).count() == 0
    twice = linededup.drop_repeated_lines(docs.unionAll(docs))
    assert {(r.doc_id, r.text) for r in twice.collect()} == {(i, x[0]) for i, x in plain_lines(rows).items()}


def test_lines_below_a_higher_threshold_stay(spark):
    docs = documents(spark, [(None, "a line that is common")] * 2 + [(None, "another common line")] * 3)
    got = linededup.drop_repeated_lines(docs, min_documents=3).orderBy("doc_id").collect()
    assert [r.n_dropped for r in got] == [0, 0, 0, 1, 1]


def plain_distance(item: str, text: str) -> int:
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in text:
        last, row[0] = row[0], 0
        for i, p in enumerate(item, 1):
            last, row[i] = row[i], min(last + (p != c), row[i] + 1, row[i - 1] + 1)
        best = min(best, row[-1])
    return best


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(2)
    for _ in range(300):
        item, text = ("".join(rng.choices("abc ", k=rng.randint(1, n))) for n in (70, 120))
        assert decontaminate.edit_distance_within(item, text) == plain_distance(item, text)


def test_short_items_are_found_exactly_and_as_whole_words(spark):
    items = ["What is the boiling point?", "Ein Satz", "7 x 8", "?"]
    rows = ["Asked: WHAT is the  boiling point, then?", "what is the boiling points", "kein satz", "ein satz", "a 7 x 8 b 17 x 8", "17 x 89", "What was the boiling point?", "?", None]
    docs = documents(spark, [(None, x) for x in rows])
    got = {(r.doc_id, r.item_id, r.edits) for r in decontaminate.find_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()}
    assert got == {(0, 0, 0), (3, 1, 0), (4, 2, 0)}


def test_edited_items_are_found_and_clean_documents_are_not(spark):
    rng = random.Random(9)
    items = [sentence(rng, rng.choice(["en", "fr"]), rng.randint(15, 40)) for _ in range(18)]
    items += ["Где находится самая большая библиотека этого города?", "Πόσους κατοίκους έχει η μεγαλύτερη πόλη της χώρας;", None, "", "?!", None, None]
    rows, want = list(texts(40)), set()
    for i, item in enumerate(items[:20]):
        plain = decontaminate.plain(item)
        budget = max(0, len(plain) // decontaminate.CHARS_PER_EDIT - 1)
        for edits in (0, budget, 4 * budget + 4):
            at = rng.sample(range(len(plain)), min(edits, len(plain)))
            edited = "".join("9" if j in at else c for j, c in enumerate(plain))
            if edits <= budget:
                want.add((len(rows), i))
            rows.append((None, f"{sentence(rng, 'en', 30)} {edited.upper() if edits == 0 else edited} {sentence(rng, 'en', 30)}"))
    docs = documents(spark, rows)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for block in (decontaminate.BLOCK_CHARS, 300):
        assert {(r.doc_id, r.item_id) for r in decontaminate.find_items(docs, benchmark, block).collect()} == want
    left = decontaminate.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(range(len(rows))) - {i for i, _ in want}
    assert decontaminate.find_items(docs, benchmark.limit(0)).count() == 0 == decontaminate.find_items(docs.limit(0), benchmark).count()
