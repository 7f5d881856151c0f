"""Score texts with a language model and with plain word frequencies.

A token is a word in lower case, or the end of the text. The model reads every word as all its subwords,
pieces of a public vocabulary that can spell any text; causal self-attention over their ids gives the
chance of the next one, and a text's score is the sum over all of them. Subwords that no training text has
share one chance equally. The frequency score uses counts of whole tokens, without context:
``log10((c + 0.1) / (N + 0.1 * (V + 1)))`` for a token seen c times among N tokens of V kinds.

The attention model is trained on every window of every training text. All tasks start from the same weights, fitted to
about ``FIRST_WINDOWS`` windows, so that the mean of their models makes sense; each then learns from all of its own texts.
Counts cover all training texts. Words with more than N / ``FREQUENT`` occurrences, at most
``FREQUENT`` words, are known to every task; the other tokens meet their counts in a join.

Edge cases: NULL text is empty and has only its end. Without training texts both scores follow from
zero counts and are 0. Repeated rows are counted and scored each. Other columns are not read.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.attention import SPAN, STEP, Attention, windows
from strata.llm.packing import RANK_FILE, Encoder
from strata.llm.textarrays import LOWER, Texts, run_sums, slices
from strata.session import stash

SMOOTHING = 0.1
FREQUENT = 200_000
#: Words whose subwords a worker remembers, in about 100 MB.
KNOWN_WORDS = 600_000
FIRST_WINDOWS, FIRST_TEXTS, LATER_RATE = 48_000, 1_500, 0.001
UNSEEN = 1
END = np.int64(0)
SLICE = 1 << 21


class Reader:
    """Reads words in lower case, with all their subword ids."""

    def __init__(self, ranks: bytes) -> None:
        self.encoder = Encoder(ranks)
        encoding = self.encoder.encoding
        self.known: dict[int, bytes] = {}
        self.opens = np.array([encoding.decode_single_token_bytes(i)[:1] == b" " for i in range(self.encoder.end)])

    def _encode(self, words: list[str]) -> list[bytes]:
        """The subword ids of each word, read together where only blanks lie between them: each blank opens a word."""
        encode, plain = self.encoder.encoding.encode_ordinary, [word.split() == [word] for word in words]
        ids = np.array(encode("".join([" " + word for word, simple in zip(words, plain) if simple])), dtype=np.int32)
        first, raw = [*(4 * np.flatnonzero(self.opens[ids])).tolist(), 4 * len(ids)], ids.tobytes()
        together = iter([raw[a:b] for a, b in zip(first, first[1:])])
        return [next(together) if simple else np.array(encode(" " + word), dtype=np.int32).tobytes() for word, simple in zip(words, plain)]

    def read(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct word hashes, the ids of these words and their bounds, each word's place among them, and the documents' bounds."""
        start, end, words = texts.words()
        key, first, place = np.unique(texts.hasher(LOWER)(start, end), return_index=True, return_inverse=True)
        key, raw, known = key.view(np.int64), LOWER[texts.data].tobytes(), self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
        keys = key.tolist()
        new = [i for i, word in enumerate(keys) if word not in known]
        spans = zip(start[first[new]].tolist(), end[first[new]].tolist())
        known.update(zip(key[new].tolist(), self._encode([raw[a:b].decode(errors="replace") for a, b in spans])))
        found = [known[word] for word in keys]
        bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4)])
        return key, np.frombuffer(b"".join(found), dtype=np.int32), bounds, place, words


def in_order(ids: np.ndarray, bounds: np.ndarray, place: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of whole documents and the documents' bounds, from what ``Reader.read`` returns."""
    each = np.diff(bounds)[place]
    at = np.concatenate([[0], np.cumsum(each)])
    return ids[np.repeat(bounds[place] - at[:-1], each) + np.arange(at[-1])], at[words]


def _ranks(rank_file: str | None) -> bytes:
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def _below(column: str, share: float) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(1 << 30)) < share * (1 << 30)


def text_windows(training: DataFrame, ranks: Broadcast[bytes], number: np.ndarray) -> DataFrame:
    """All windows of all texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(ranks.value)
        for batch in batches:
            for texts in slices(batch.column("text"), SLICE):
                own, at = in_order(*reader.read(texts)[1:])
                known, wanted, _ = windows(number[own], at)
                rows = np.hstack([known, wanted[:, -1:]]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in rows], pa.binary())], ["ids"])

    return training.select("text").mapInArrow(cut, "ids binary")


def _unpack(ids: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    rows = np.frombuffer(b"".join(ids.to_pylist()), dtype=np.int32).reshape(-1, SPAN + 1)
    return rows[:, :-1], rows[:, SPAN - STEP + 1 :]


def train(every: DataFrame, first: DataFrame, counts: np.ndarray) -> Attention:
    """Find common weights to start from with some of the ``first`` windows, fit them to ``every`` window in parallel, and take the mean of the tasks' models."""
    model, n = Attention(len(counts), counts), first.count()
    if not n:
        return model
    some = first.where(_below("ids", FIRST_WINDOWS / n)).orderBy("ids").toArrow()
    model.train(*_unpack(some.column("ids")))
    shared = every.sparkSession.sparkContext.broadcast(model)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n = deepcopy(shared.value), 0
        for batch in batches:
            if len(batch):
                own.train(*_unpack(batch.column("ids")), steps=-(-len(batch) // 96), rate=LATER_RATE)
                n += len(batch)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([np.concatenate([x.ravel() for x in own.weights.values()]).tobytes()])], ["n", "weights"])

    fitted = every.mapInArrow(fit, "n long, weights binary").rdd.map(lambda r: (r.n, r.n * np.frombuffer(r.weights, dtype=np.float32)))
    n, total = fitted.treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))
    cuts = np.cumsum([x.size for x in model.weights.values()])[:-1]
    model.weights = {k: x.reshape(old.shape).astype(np.float32) for (k, old), x in zip(model.weights.items(), np.split(total / n, cuts))}
    return model


def count_words(training: DataFrame, ranks: Broadcast[bytes]) -> DataFrame:
    """Occurrences c of each word (hash; the end of a text is word 0) and of each subword (id) in all training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(ranks.value)
        for batch in batches:
            for texts in slices(batch.column("text"), SLICE):
                key, ids, bounds, place, _ = reader.read(texts)
                n = np.bincount(place, minlength=len(key))
                pieces = np.bincount(ids, np.repeat(n, np.diff(bounds))).astype(np.int64)
                seen = np.flatnonzero(pieces)
                columns = [np.concatenate([key, [END], seen]), np.arange(len(key) + 1 + len(seen)) > len(key), np.concatenate([n, [len(texts)], pieces[seen]])]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["word", "is_subword", "c"])

    return training.select("text").mapInArrow(count, "word long, is_subword boolean, c long").groupBy("word", "is_subword").agg(F.sum("c").alias("c"))


def score(docs: DataFrame, training: DataFrame, rank_file: str | None = None) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score (both log10) of every document."""
    ranks = docs.sparkSession.sparkContext.broadcast(_ranks(rank_file))
    stored = stash(count_words(training, ranks), "word-counts")
    counts = stored.where("not is_subword").select("word", "c")
    total, kinds, ends = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1)), F.coalesce(F.sum(F.when(F.col("word") == int(END), F.col("c"))), F.lit(0))).first()
    seen = stored.where("is_subword").orderBy(F.desc("c"), "word").select("word", "c").toArrow()
    number = np.full(len(ranks.value.splitlines()), UNSEEN)
    number[seen.column("word").to_numpy()] = np.arange(len(seen)) + UNSEEN + 1
    unseen_log = np.log10(max(1, len(number) - len(seen)))
    start = stash(text_windows(training.where(_below("doc_id", FIRST_TEXTS / max(1, ends))), ranks, number), "first-windows")
    model = train(text_windows(training, ranks, number), start, np.concatenate([[ends, 0], seen.column("c").to_numpy()]))
    frequent = counts.where(F.col("c") * FREQUENT > total).orderBy("word").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((model, number, frequent.column("word").to_numpy(), frequent.column("c").to_numpy()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, number, word, c = shared.value
        reader = Reader(ranks.value)
        for batch in batches:
            for texts in slices(batch.column("text"), SLICE):
                key, pieces, bounds, place, words = reader.read(texts)
                at = np.searchsorted(word, key).clip(max=max(len(word) - 1, 0))
                often = word[at] == key if len(word) else np.zeros(len(key), dtype=bool)
                own = np.where(often, np.log10(np.where(often, c[at], 1) + SMOOTHING), 0) if len(word) else np.zeros(len(key))
                ids, at = in_order(number[pieces], bounds, place, words)
                known, wanted, doc = windows(ids, at)
                chance = np.bincount(doc, model.log10(known, wanted), len(texts)) - unseen_log * run_sums(ids == UNSEEN, at)
                rare = ~often[place]
                rare_at = np.concatenate([[0], np.cumsum(rare)])[words]
                n = np.diff(words)
                columns = [
                    batch.column("doc_id").slice(texts.first, len(texts)),
                    pa.array(n + 1),
                    pa.array(n - np.diff(rare_at)),
                    pa.array(run_sums(own[place], words)),
                    pa.array(chance),
                    pa.ListArray.from_arrays(pa.array(rare_at, pa.int32()), pa.array(key[place[rare]])),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_frequent", "frequent", "chance", "rare"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    whole = texts.mapInArrow(read, "doc_id long, n_tokens long, n_frequent long, frequent double, chance double, rare array<long>")
    whole = stash(whole.withColumn("row", F.monotonically_increasing_id()), "document-scores")
    tokens = whole.select("row", F.explode("rare").alias("word"))
    found = tokens.join(counts.where(F.col("c") * FREQUENT <= total), "word")
    rare = found.groupBy("row").agg(F.count(F.lit(1)).alias("n_rare"), F.sum(_log(F.col("c"))).alias("rare_sum"))
    known = F.coalesce("n_rare", F.lit(0))
    unseen = F.size("rare") - known
    logs = F.col("frequent") + F.coalesce("rare_sum", F.lit(0.0)) + unseen * _log(F.lit(0)) + _log(F.lit(ends))
    return whole.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + known + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * _log(F.lit(total + SMOOTHING * kinds))).alias("base_score"),
        (F.col("chance") if total else F.lit(0.0)).alias("score"),
    )


def _log(count: Column) -> Column:
    return F.log10(count + SMOOTHING)
