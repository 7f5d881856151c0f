"""Language prediction and text scores, on made-up texts whose language and counts are known."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import attention, langid, lmscore
from strata.llm.attention import SPAN, STEP, Attention, windows
from strata.llm.textarrays import slices
from tests.llm.rows import ODD, documents, texts
from tests.llm.test_statistics import WORD


def test_languages_of_held_out_texts(spark):
    rows = texts(240)
    docs = documents(spark, rows)
    model = langid.learn(docs.where("doc_id % 3 != 0"))
    got = {r.doc_id: r for r in langid.predict(docs, model).collect()}
    assert len(got) == len(rows)
    out = [i for i, (lang, _) in enumerate(rows) if lang and i % 3 == 0]
    assert np.mean([got[i].lang_pred == rows[i][0] for i in out]) > 0.95
    for i, text in enumerate(ODD, 240):
        letters = any(c.isalpha() for c in text or "")
        assert (got[i].lang_pred == "und") == (not letters)
        assert 0 <= got[i].score <= 1 and (letters or got[i].score == 0)


def test_nothing_to_learn_from(spark):
    docs = documents(spark, texts(3))
    none = langid.learn(docs.where("lang = 'xx'"))
    assert {(r.lang_pred, r.score) for r in langid.predict(docs, none).collect()} == {("und", 0.0)}
    assert langid.predict(docs.limit(0), none).count() == 0


def test_code_lengths_are_those_of_a_distribution(spark):
    docs = documents(spark, texts(60))
    model = langid.learn(docs)
    chances = np.exp2(-model.bits.reshape(-1, langid.SYMBOLS, len(model.languages)))
    assert np.allclose(chances.sum(axis=1), 1, atol=1e-3)


def test_unseen_followers_cost_an_escape(monkeypatch):
    monkeypatch.setattr(langid, "MIN_COUNT", 1)
    part = next(slices(pa.array(["ab ab ac"])))
    code, _ = langid.symbols(part)
    gram, n = np.unique(langid._grams(code), return_counts=True)
    model = langid._tables(["x"], np.zeros(len(gram), dtype=np.int64), gram, n)
    row = model.bits.reshape(-1, langid.SYMBOLS)[model.row[(2 * langid.SYMBOLS + 0) * langid.SYMBOLS + 1]]
    # After "b a": once "b", once "c"; two kinds, so each is 1 of 4 and all others share an escape of 2 of 4.
    chance = np.exp2(-row.astype(float))
    assert chance[2] == pytest.approx(1 / 4, abs=1e-4) == chance[3]
    assert chance.sum() - chance[2] - chance[3] == pytest.approx(1 / 2, abs=1e-4)


def test_windows_ask_for_every_id_once():
    rng = np.random.default_rng(0)
    lengths = [0, 1, STEP - 1, STEP, STEP + 1, 3 * SPAN + 5, 0]
    at = np.concatenate([[0], np.cumsum(lengths)])
    ids = rng.integers(2, 9, at[-1])
    known, wanted, doc = windows(ids, at)
    for i, n in enumerate(lengths):
        own = [0, *ids[at[i] : at[i + 1]], 0]
        asked = [(k, w) for ks, ws in zip(known[doc == i][:, -STEP:], wanted[doc == i]) for k, w in zip(ks, ws) if w >= 0]
        assert asked == list(zip(own, own[1:]))


@pytest.mark.parametrize("head", [attention.HEAD, 3])
def test_gradients_equal_differences(monkeypatch, head):
    monkeypatch.setattr(attention, "HEAD", head)
    rng = np.random.default_rng(1)
    model = Attention(7)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    known, wanted, _ = windows(rng.integers(1, 7, 90), np.array([0, 5, 90]))
    n = (wanted >= 0).sum()
    loss = lambda: -model.log10(known, wanted).sum() * np.log(10) / n
    for name, gradient in model._gradients(known, wanted).items():
        flat = model.weights[name].reshape(-1)
        for i in rng.integers(0, min(flat.size, 30), 3):
            old = flat[i]
            flat[i] = old + 1e-4
            up = loss()
            flat[i] = old - 1e-4
            down, flat[i] = loss(), old
            assert gradient.reshape(-1)[i] == pytest.approx((up - down) / 2e-4, abs=2e-5)


def test_chances_of_all_ids_add_up_to_one(monkeypatch):
    monkeypatch.setattr(attention, "HEAD", 3)
    monkeypatch.setattr(attention, "MOST_MEMBERS", 4)
    model = Attention(15, np.arange(15)[::-1])
    known, wanted, _ = windows(np.array([4, 9, 2]), np.array([0, 3]))
    each = np.repeat(np.where(np.arange(STEP) == 3, wanted, -1), 15, axis=0)
    each[:, 3] = np.arange(15)
    assert (10 ** model.log10(np.repeat(known, 15, axis=0), each)).sum() == pytest.approx(1, abs=1e-5)


def test_words_have_the_subwords_they_have_alone():
    # Made-up text with blanks that only some tools split at, inside words and at their ends.
    text = "Plain words\u00a0 \u2003x, a\u00a0b ÉTÉ's 12\u2009 don't \x1c \u3000 end\n中文 \u0085y plain"
    reader = lmscore.Reader(lmscore._ranks(None))
    for _ in range(2):
        key, ids, bounds, place, _ = reader.read(next(slices(pa.array([text]))))
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
        got = [ids[bounds[i] : bounds[i + 1]].tolist() for i in place]
        assert got == [reader.encoder.encoding.encode_ordinary(" " + word) for word in WORD.findall(lower)]


@pytest.mark.parametrize("scale", [1, 60])
def test_attention_hears_what_its_formula_says(scale):
    rng = np.random.default_rng(3)
    model = Attention(9)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    model.weights["ask"] *= 10 * scale
    model.weights["distance"][:] = rng.normal(0, 1, SPAN)
    known, _, _ = windows(rng.integers(1, 9, 80), np.array([0, 3, 80]))
    heard, w = model._forward(known)[4], model.weights
    for row, states in zip(known, heard):
        for i in range(STEP):
            at = SPAN - STEP + i
            before = [j for j in range(at + 1) if row[j] >= 0]
            if row[at] < 0:
                continue
            force = np.array([w["ask"][row[at]] @ w["offer"][row[j]] + w["distance"][at - j] for j in before])
            share = np.exp(force - force.max())
            want = share @ w["pass"][row[before]] / share.sum() + w["direct"][row[at]]
            assert np.allclose(states[i], want, atol=1e-5)


def test_training_grows_with_the_corpus_and_takes_long_texts(spark):
    with open(f"{os.environ['TOKENIZER_DIR']}/{lmscore.RANK_FILE}", "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    number = np.full(len(ranks.value.splitlines()), lmscore.UNSEEN)
    drawn = [lmscore.text_windows(documents(spark, [("en", "word " * 25_000)] * n), ranks, number).count() for n in (40, 160)]
    assert drawn == [n * -(-25_001 // STEP) for n in (40, 160)]


def test_one_pass_over_windows_sees_each_of_them(monkeypatch):
    seen, learn = set(), attention.Attention._gradients

    def noted(self, known, wanted):
        seen.update(row.tobytes() for row in known)
        return learn(self, known, wanted)

    monkeypatch.setattr(attention.Attention, "_gradients", noted)
    known, wanted, _ = windows(np.arange(1, 3200), np.array([0, 3199]))
    Attention(3200).train(known, wanted, steps=10, batch=10)
    assert len(seen) == len(known) == 100


def test_every_part_of_a_word_counts(spark):
    # Made-up words with one beginning: the first goes on as German words of the training texts do, the second does not.
    docs = documents(spark, [("de", "keitungkeitung"), ("de", "keitzqxjkvwqzx")])
    usual, odd = lmscore.score(docs, documents(spark, texts(60))).orderBy("doc_id").collect()
    assert usual.base_score == odd.base_score and usual.score > odd.score + 2


@pytest.mark.parametrize("frequent", [lmscore.FREQUENT, 20])
def test_scores_follow_the_counts_and_beat_them(spark, monkeypatch, frequent):
    monkeypatch.setattr(lmscore, "FREQUENT", frequent)
    rows = texts(150)
    docs = documents(spark, rows)
    out = F.col("doc_id") % 5 == 0
    got = {r.doc_id: r for r in lmscore.score(docs, docs.where(~out)).collect()}
    words = [[*WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")), None] for _, text in rows]
    counts = Counter(w for i, own in enumerate(words) if i % 5 for w in own)
    total = sum(counts.values())
    assert len(got) == len(rows)
    for i, own in enumerate(words):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert got[i].base_score == pytest.approx(base)
    held = [i for i in range(0, 150, 5)]
    assert sum(got[i].score for i in held) > sum(got[i].base_score for i in held)


def test_scores_without_training_texts(spark):
    docs = documents(spark, texts(2))
    assert {(r.n_known, r.base_score, r.score) for r in lmscore.score(docs, docs.limit(0)).collect()} == {(0, 0.0, 0.0)}
