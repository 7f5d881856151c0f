"""Bring conversations of any known layout into one marked-up text with a loss mask.

A record's layout is told by its fingerprint: a hash of the nested field paths that are filled.
The fingerprint selects a declared mapping from fields to turns. Turns become pieces: a marker with
the role, the text, an end marker. The pieces joined are the training text; a piece counts for the
loss when it is the text of an assistant turn. Marker characters inside texts and roles are escaped so
that no text can end or open a turn, and unescaping gives back exactly what was there.

Everything is a Spark column expression. One conversation is one row of the result, so a single
conversation must fit in a row.

Edge cases: NULL text or role in a table of turns is an empty string. Rows with the same turn number are
ordered by role and text; repeated rows stay. A record of an unknown layout, or with nothing filled, has
no turns. Other columns are ignored unless their names belong to a layout.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPEN, CLOSE, END = "<|turn:", "|>", "<|end|>"
ESCAPES = [("\\", "\\\\"), ("<|", "<\\|"), ("|>", "|\\>")]
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """``turns`` are pairs of a role and the field with its text; or ``each`` is a list whose items have role and text."""

    turns: tuple[tuple[str, str], ...] = ()
    each: tuple[str, str, str] | None = None

    def paths(self) -> list[str]:
        return sorted(f"{self.each[0]}[].{x}" for x in self.each[1:]) if self.each else sorted({x for _, x in self.turns} | {r[1:] for r, _ in self.turns if r[0] == "@"})

    def convert(self) -> Column:
        if self.each:
            items, role, text = self.each
            return F.transform(items, lambda x: _turn(_known_role(x[role]), x[text]))
        return F.array(*(_turn(F.col(role[1:]) if role[0] == "@" else F.lit(role), F.col(text)) for role, text in self.turns))


LAYOUTS = [
    Layout((("@role", "text"),)),
    Layout((("user", "prompt"), ("assistant", "completion"))),
    Layout((("user", "prompt"), ("assistant", "response"))),
    Layout((("user", "question"), ("assistant", "answer"))),
    Layout((("user", "instruction"), ("assistant", "output"))),
    Layout((("system", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout(each=("messages", "role", "content")),
    Layout(each=("conversations", "from", "value")),
]


def _known_role(role: Column) -> Column:
    return F.coalesce(*(F.when(role == old, F.lit(new)) for old, new in ROLES.items()), role)


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role.cast("string"), F.lit("")).alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))


def field_paths(schema: T.StructType) -> dict[str, list[str]]:
    """For each column the paths of its leaves; ``[]`` marks the items of a list."""

    def below(kind: T.DataType, path: str) -> list[str]:
        if isinstance(kind, T.ArrayType):
            return below(kind.elementType, path + "[]")
        if isinstance(kind, T.StructType):
            return [x for f in kind for x in below(f.dataType, f"{path}.{f.name}")]
        return [path]

    return {f.name: sorted(below(f.dataType, f.name)) for f in schema}


def fingerprint(schema: T.StructType) -> Column:
    """Hash of the filled paths of a record, of those that any layout knows."""
    known = {x for layout in LAYOUTS for x in layout.paths()}
    filled = [F.when(F.col(name).isNotNull(), F.lit("\n".join(own))) for name, paths in sorted(field_paths(schema).items()) if (own := [x for x in paths if x in known])]
    return F.xxhash64(F.concat_ws("\n", *filled)) if filled else F.lit(None).cast("long")


def canonical_turns(records: DataFrame) -> DataFrame:
    """Add ``turns``, a list of role and text, by the mapping that the record's fingerprint selects."""
    there = {x for paths in field_paths(records.schema).values() for x in paths}
    usable = [x for x in LAYOUTS if set(x.paths()) <= there]
    marked = records.withColumn("__layout", fingerprint(records.schema))
    chosen = [F.when(F.col("__layout") == F.xxhash64(F.lit("\n".join(x.paths()))), x.convert()) for x in usable]
    return marked.withColumn("turns", F.coalesce(*chosen, F.array().cast(TURNS))).drop("__layout")


def escape(text: Column) -> Column:
    return reduce(lambda x, pair: F.replace(x, *map(F.lit, pair)), ESCAPES, text)


def unescape(text: Column) -> Column:
    return reduce(lambda x, pair: F.replace(x, *map(F.lit, pair[::-1])), ESCAPES[::-1], text)


def mark_up(turns: Column) -> Column:
    """Turns as pieces of text, each with whether it counts for the loss."""
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    plain = F.lit(False)
    return F.flatten(F.transform(turns, lambda t: F.array(piece(F.concat(F.lit(OPEN), escape(t["role"]), F.lit(CLOSE)), plain), piece(escape(t["text"]), t["role"] == "assistant"), piece(F.lit(END), plain))))


def format_conversations(rows: DataFrame) -> DataFrame:
    """conv_id and pieces of every conversation of a table with one turn a row (conv_id, turn, role, text)."""
    filled = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = canonical_turns(filled).select("conv_id", F.struct("turn", "turns").alias("row"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    return whole.select("conv_id", mark_up(F.flatten("rows.turns")).alias("pieces"))


def read_back(formatted: DataFrame) -> DataFrame:
    """The turns that the joined text holds, the text that counts for the loss, and the length of the whole."""
    text = F.array_join("pieces.text", "")
    loss = F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescape(p["text"])), "")
    parts = formatted.select("conv_id", F.split(text, r"<\|end\|>").alias("parts"), loss.alias("loss_text"), F.length(text).alias("formatted_chars"))
    turn = lambda part: F.split(part, r"\|>", 2)
    halves = parts.withColumn("halves", F.transform(F.slice("parts", 1, F.size("parts") - 1), turn))
    of = lambda x: F.struct(unescape(F.substr(x[0], F.lit(len(OPEN) + 1))).alias("role"), unescape(x[1]).alias("text"))
    return halves.select("conv_id", F.transform("halves", of).alias("turns"), "loss_text", F.col("formatted_chars").cast("long").alias("formatted_chars"))


def digest(formatted: DataFrame) -> DataFrame:
    """Counts and hashes of what :func:`read_back` gives, one row a conversation."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(formatted).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
