"""Small made-up documents for the tests: plain ones and odd ones."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": "th er on an re he in ed nd ha at en es of or".split(), "de": "sch ung ein ich ver ge be ach keit zu lich ä ö ü".split(), "fr": "é è que oi eau eux ment la tion re ou ç".split()}

#: NULLs, empty and blank texts, one word, repeats, line breaks, other scripts, symbols, a very long text.
ODD = [None, "", " \t\n\r ", "\n\n", "one", "one", "two words", "Δέλτα 中文 é x y", "1234 5678", "%%% $$$", "a b a b a b a b a b", "same line of text\nsame line of text\n SAME line of text ", "word " * 30_000]


def sentence(rng: random.Random, lang: str, words: int) -> str:
    parts = SYLLABLES[lang]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) + rng.choice(["", "", "", ".", ","]) for _ in range(words))


def texts(n: int = 60, seed: int = 1) -> list[tuple[str | None, str | None]]:
    rng = random.Random(seed)
    plain = [(lang := rng.choice(["en", "de", "fr"]), "\n".join(sentence(rng, lang, rng.randint(5, 60)) for _ in range(rng.randint(1, 6)))) for _ in range(n)]
    return [(lang, text) for lang, text in plain] + [(None, x) for x in ODD]


def documents(spark: SparkSession, rows: list[tuple[str | None, str | None]]) -> DataFrame:
    """Rows of (lang, text); every third source is NULL. Extra columns have names that operators use themselves."""
    data = [(i, text, lang, None if i % 3 == 2 else f"src{i % 3}", len(text or "")) for i, (lang, text) in enumerate(rows)]
    frame = spark.createDataFrame(data, SCHEMA).repartition(3)
    return frame.selectExpr("*", "1 as size", "'x' as rep", "'y' as hit", "0 as times", "0.5 as kept", "'k' as key")
