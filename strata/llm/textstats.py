"""Counts and ratios that describe a text, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from strata.llm.textarrays import SPACE, Texts, mix, run_sums, slices

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RATIOS = ["mean_word_chars", "symbol_share", "dup_line_share", "repeat_share", "distinct_share", "upper_share", "digit_share", "mark_share", "line_words"]


def _marks(of: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(of)] = True
    return table


IS_SYMBOL = _marks(SYMBOLS)
IS_UPPER = _marks(bytes(range(65, 91)))
IS_DIGIT = _marks(b"0123456789")
IS_MARK = _marks(bytes(c for c in range(33, 127) if not chr(c).isalnum()))
WINDOW = 3


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which of the keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:]] |= same
    out[order[:-1]] |= same
    return out


def _distinct(keys: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Number of distinct keys of each owner; keys of different owners differ."""
    order = np.argsort(keys)
    fresh = np.ones(len(keys), dtype=bool)
    fresh[1:] = keys[order][1:] != keys[order][:-1]
    return np.bincount(owner[order[fresh]], minlength=n)


def _of(texts: Texts) -> dict[str, np.ndarray]:
    n, data, at = len(texts), texts.data, texts.at
    start, end, words = texts.words()
    hashed = texts.hasher()
    count = np.diff(words)
    doc = np.repeat(np.arange(n), count)
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))
    word = hashed(start, end)

    repeated = np.zeros(len(word), dtype=bool)
    if len(word) >= WINDOW:
        window = mix(word[:-2] + np.uint64(3) * mix(word[1:-1] + np.uint64(5) * mix(word[2:]))) ^ salt[doc[:-2]]
        inside = np.flatnonzero(doc[:-2] == doc[2:])
        again = inside[_repeated(window[inside])]
        for i in range(WINDOW):
            repeated[again + i] = True

    cut = np.flatnonzero(data == 10)
    line_start = np.sort(np.concatenate([at[:-1], cut + 1]))
    line_doc = np.sort(np.concatenate([np.arange(n), np.searchsorted(at, cut, side="right") - 1]))
    line_end = np.append(line_start[1:], len(data))
    last = np.append(line_doc[1:] != line_doc[:-1], True)
    line_end = np.where(last, at[line_doc + 1], line_end - 1)
    filled = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_doc, line = line_doc[filled], hashed(line_start[filled], line_end[filled])
    n_lines = np.bincount(line_doc, minlength=n)

    per = lambda flags: run_sums(flags.astype(np.int8), at)
    solid = per((data & 0xC0) != 0x80) - per(SPACE[data])
    out = {
        "n_words": count.astype(np.int64),
        "word_chars": solid,
        "n_symbols": per(IS_SYMBOL[data]),
        "n_dup_lines": n_lines - _distinct(line ^ salt[line_doc], line_doc, n),
        "n_repeat_words": run_sums(repeated.astype(np.int8), words),
    }
    share = lambda a, b: a / np.maximum(b, 1)
    return out | {
        "mean_word_chars": share(solid, count),
        "symbol_share": share(out["n_symbols"], solid),
        "dup_line_share": share(out["n_dup_lines"], n_lines),
        "repeat_share": share(out["n_repeat_words"], count),
        "distinct_share": share(_distinct(word ^ salt[doc], doc, n), count),
        "upper_share": share(per(IS_UPPER[data]), solid),
        "digit_share": share(per(IS_DIGIT[data]), solid),
        "mark_share": share(per(IS_MARK[data]), solid),
        "line_words": share(count, n_lines),
    }


def describe(column: pa.Array) -> dict[str, np.ndarray]:
    """Every count and ratio for each text of the column; a NULL counts as an empty text."""
    parts = [_of(x) for x in slices(column)]
    names = COUNTS + RATIOS
    return {k: np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, dtype=np.int64 if k in COUNTS else np.float64) for k in names}
