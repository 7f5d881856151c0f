"""Near copies and URL verdicts against plain versions."""

from __future__ import annotations

import random
import re


import numpy as np
import pytest

from strata.llm import dartminhash, neardup, urlfilter
from strata.llm.textarrays import mix
from strata.llm.urlfilter import Rule
from tests.llm.rows import documents, texts
from tests.llm.test_statistics import WORD


def shingle_set(text: str | None) -> frozenset[tuple[str, ...]]:
    words = WORD.findall((text or "").lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def plain_classes(rows: list[str | None]) -> dict[int, int]:
    sets = [shingle_set(x) for x in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and len(a & b) >= 0.8 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    return dict(enumerate(root))


def altered(rng: random.Random, text: str, share: float) -> str:
    return " ".join(f"new{rng.random()}" if rng.random() < share else w for w in text.split(" "))


def copies() -> list[str | None]:
    rng = random.Random(4)
    rows = [text for _, text in texts(30)]
    first = max(rows[:30], key=len)
    rows += [altered(rng, first, rng.choice([0, 0.002, 0.01, 0.03, 0.1])) for _ in range(60)]
    rows += [altered(rng, x, 0.004) for x in rows[:10] for _ in range(2)]
    return rows


@pytest.mark.parametrize("block", [neardup.BLOCK_SHINGLES, 2_000])
def test_classes_are_those_of_all_similar_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", block)
    rows = copies()
    docs = documents(spark, [(None, x) for x in rows])
    want = plain_classes(rows)
    assert len(set(want.values())) < len(rows) - 30
    assert {r.doc_id: r.class_id for r in neardup.near_duplicate_classes(docs).collect()} == want
    kept = neardup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert neardup.near_duplicate_classes(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(200 + i, 200 + (i + 1) % 9) for i in range(9)] + [(7, 7), (5, 6)]
    got = {r.node: r.root for r in neardup.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)} | {200 + i: 200 for i in range(1, 9)}
    assert got == want


def test_signatures_agree_as_often_as_weighted_sets_overlap():
    rng = np.random.default_rng(3)
    element = mix(np.arange(300, dtype=np.uint64))
    a, b = rng.integers(0, 9, 300) + 0.0, rng.integers(0, 9, 300) + 0.0
    b[:200] = a[:200]
    rows = [(element[w > 0], w[w > 0]) for w in (a, b)]
    owner = np.repeat([0, 1], [len(x) for x, _ in rows])
    k = 4096
    found = dartminhash.signatures(np.concatenate([x for x, _ in rows]), np.concatenate([w for _, w in rows]), owner, 3, k)
    want = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((found[0] == found[1]).mean() - want) < 4 * (want * (1 - want) / k) ** 0.5
    assert not found[2].any() and found[:2].all()


RULES = [Rule("org", "/", "allow"), Rule("shop.org", "/es/", "block"), Rule("shop.org", "/en/1", "block"), Rule("com", "/de/", "block"), Rule("com", "/fr/", "allow")]


def plain_url(url: str | None) -> tuple[str, str, str | None, str | None]:
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].translate(str.maketrans(urlfilter.UPPER, urlfilter.LOWER)), found[2]) if found else ("", "")
    fitting = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    rule = max(fitting, key=lambda r: len(r.text), default=None)
    return host, path, rule and rule.text, rule and rule.verdict


def test_declared_rules_and_mined_combinations(spark):
    rng = random.Random(1)
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(['', 'www.', 'M.'])}{rng.choice(['shop', 'news'])}.{rng.choice(['org', 'com', 'net'])}{rng.choice(['', '/', '/en/1', '/en/2?x=1', '/es/9', '/de/a.html', '/fr/#top', '?q', '/de'])}" for _ in range(400)]
    urls += ["http://www.shop.org/es/a.php", "http://shop.net/es/b.php"] * 20
    urls += [None, "", "no scheme/de/", "://", "a://b://c/d", "http://org", "http://xorg/", "http://com/de/\nline?x", "http://" + "a." * 300 + "com/de/" + "x/" * 3000]
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)], "page_id long, url string, host string, rule int")
    got = {r.page_id: r for r in urlfilter.judge(pages, RULES).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule, verdict = plain_url(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")
    # Every labelled page with this ending is blocked, so those of undecided sites are too.
    assert {r.verdict for r in got.values() if r.rule is None and r.path.endswith(".php")} == {"block"}
    assert urlfilter.judge(pages.limit(0), RULES).count() == 0


def test_mined_combinations_have_their_support_and_confidence(spark):
    rng = random.Random(8)
    rows = [(sorted({f"t{rng.randint(0, 5)}" for _ in range(3)}), rng.choice(["allow", "block", "block"])) for _ in range(300)]
    found = urlfilter.mine(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.02, 0.6)
    assert found
    for parts, verdict, sure, support in found:
        inside = [v for own, v in rows if parts <= set(own)]
        assert sure == pytest.approx(inside.count(verdict) / len(inside)) and sure >= 0.6
        assert support == pytest.approx(inside.count(verdict) / len(rows)) and support >= 0.02
