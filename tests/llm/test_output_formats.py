"""Packed rows and chat texts give back exactly what went in."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np



from strata.llm import chat, packing
from tests.llm.rows import documents, texts


def test_packed_rows_hold_every_document(spark):
    rows = [x for _, x in texts(40)] + ["a  b \n\n c\t d  ", "wide\u00a0 blank\u2003x", " lead", "don't 12 it's"]
    docs = documents(spark, [(None, x) for x in rows])
    with open(f"{os.environ['TOKENIZER_DIR']}/{packing.RANK_FILE}", "rb") as file:
        encoding = packing.Encoder(file.read()).encoding
    for length, group in ((128, 5_000), (2048, packing.GROUP_IDS)):
        parts = defaultdict(dict)
        for r in packing.packed_rows(docs, row_ids=length, group_ids=group).collect():
            ids = np.frombuffer(r.token_ids, dtype="<u2")
            assert len(ids) == length and r.segment_ends[0] == 0 and (ids[r.segment_ends[-1] :] == encoding.n_vocab).all()
            for a, b, at, doc in zip(r.segment_ends, r.segment_ends[1:], r.position_starts, r.doc_ids):
                assert b > a and at not in parts[doc]
                parts[doc][at] = ids[a:b].tolist()
        whole = {doc: sum((x for _, x in sorted(own.items())), []) for doc, own in parts.items()}
        assert whole == {i: [*encoding.encode_ordinary(x or ""), encoding.n_vocab] for i, x in enumerate(rows)}
    assert packing.packed_rows(docs.limit(0)).count() == 0


def test_best_fit_decreasing():
    rng = random.Random(0)
    for _ in range(50):
        lengths = [rng.randint(1, 150) for _ in range(rng.randint(0, 80))]
        rows = packing.pack(lengths, 64)
        free: list[int] = []
        for size in sorted((n % 64 for n in lengths if n % 64), reverse=True):
            fitting = [x for x in free if x >= size]
            if fitting:
                free.remove(min(fitting))
            free.append((min(fitting) if fitting else 64) - size)
        assert sorted(64 - sum(n for _, _, n in row) for row in rows) == sorted([*free, *[0] * sum(n // 64 for n in lengths)])


#: Made up to look like the markers of the format.
MARKERS = ["\\", "<|end|>", "<|turn:user|>", "<\\|", "\\\\<|", "|\\>", "<|>", "\\### Assistant: </turn> ok", "", None, "<", "|>", "\n"]


def test_turns_and_loss_text_come_back(spark):
    rng = random.Random(6)
    pick = lambda: None if rng.random() < 0.1 else "".join(rng.choice(MARKERS) or "" for _ in range(rng.randint(0, 6)))
    rows = [(conv, turn, rng.choice(["user", "assistant", "system", None, "odd|>\n<|role"]), pick()) for conv in [*range(40), None] for turn in range(rng.randint(1, 6))]
    rows += rows[:5] + [(1, None, "user", "no turn")]
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], "conv_id long, turn int, role string, text string, turns string, messages string").repartition(4)
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(frame)).collect()}
    want = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (str(r[0]), r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        want[conv].append((role or "", text or ""))
    assert {k: sorted(map(tuple, r.turns)) for k, r in got.items()} == {k: sorted(v) for k, v in want.items()}
    for k, r in got.items():
        assert r.loss_text == "".join(t for role, t in map(tuple, r.turns) if role == "assistant")
    once = {k for k, v in want.items() if k not in {r[0] for r in rows[-6:]}}
    assert all(list(map(tuple, got[k].turns)) == want[k] for k in once)
    assert chat.digest(chat.format_conversations(frame.limit(0))).count() == 0


def test_layouts_are_told_by_their_fields(spark):
    schema = "id int, prompt string, completion string, instruction string, input string, output string, messages array<struct<role:string,content:string>>, conversations array<struct<from:string,value:string>>, note string"
    rows = [
        (0, "p", "c", None, None, None, None, None, "n"),
        (1, None, None, "i", None, "o", None, None, None),
        (2, None, None, "i", "in", "o", None, None, None),
        (3, None, None, None, None, None, [("user", "a"), ("assistant", None)], None, None),
        (4, None, None, None, None, None, None, [("human", "q"), ("gpt", "r")], None),
        (5, "p", None, None, None, "o", None, None, None),
        (6, None, None, None, None, None, None, None, "n"),
    ]
    got = {r.id: [tuple(t) for t in r.turns] for r in chat.canonical_turns(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        0: [("user", "p"), ("assistant", "c")],
        1: [("user", "i"), ("assistant", "o")],
        2: [("system", "i"), ("user", "in"), ("assistant", "o")],
        3: [("user", "a"), ("assistant", "")],
        4: [("user", "q"), ("assistant", "r")],
        5: [],
        6: [],
    }
