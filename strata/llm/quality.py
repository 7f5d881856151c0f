"""Keep or reject documents by boosted trees over statistics of their text.

Fixed rules come first: a text needs ``MIN_WORDS`` words and at most half of them in
repeated three-word windows. The trees learn the 0/1 quality label from at most
``max_train`` labelled documents, chosen by a hash of their id; fewer symbols, repeated lines
and repeated words can only raise a document's score.

Edge cases: a NULL or empty text has no words and fails the fixed rules. Without labels, or with
one class only, the fixed rules alone decide as long as that class is not 0. Labels that are NULL
or have no document are ignored; a document labelled more than once counts once per label row.
Other columns of the input are neither read nor changed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.boosting import Trees, fit
from strata.llm.textstats import COUNTS, RATIOS, describe

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
CONSTRAINTS = {"symbol_share": -1, "dup_line_share": -1, "repeat_share": -1}
MAX_TRAIN = 20_000


def base_failed(stats: dict[str, np.ndarray]) -> np.ndarray:
    words = stats["n_words"]
    return (words < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * words)


def features(stats: dict[str, np.ndarray]) -> np.ndarray:
    """What the trees read of each text, one row per text."""
    return np.stack([np.log1p(stats["n_words"]), *(stats[k] for k in RATIOS)], axis=1)


def train(docs: DataFrame, labels: DataFrame, max_train: int = MAX_TRAIN) -> Trees:
    """Fit on the texts of at most ``max_train`` labelled documents; only their statistics reach the driver."""
    chosen = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_train)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = features(describe(batch.column("text")))
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float64())), batch.column("quality")], ["stats", "quality"])

    rows = texts.mapInArrow(measure, "stats array<double>, quality int").toArrow()
    width = 1 + len(RATIOS)
    stats = np.array(rows.column("stats").to_pylist(), dtype=np.float64).reshape(-1, width)
    label = rows.column("quality").to_numpy().astype(np.float64)
    order = np.lexsort([*stats.T, label])
    return fit(stats[order], label[order], np.array([0, *(CONSTRAINTS.get(k, 0) for k in RATIOS)]))


def judge(docs: DataFrame, model: Trees) -> DataFrame:
    """Per document its id, the counts, the fixed rules' verdict, the trees' score and the final verdict."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = describe(batch.column("text"))
            failed, p = base_failed(stats), model.probability(features(stats))
            columns = [batch.column("doc_id"), *(pa.array(stats[k], pa.int64()) for k in COUNTS), pa.array(failed), pa.array(~failed & (p >= 0.5)), pa.array(p)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "base_failed", "kept", "quality_score"])

    counts = ", ".join(f"{k} long" for k in COUNTS)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, f"doc_id long, {counts}, base_failed boolean, kept boolean, quality_score double")


def keep_good(docs: DataFrame, model: Trees) -> DataFrame:
    """The documents that pass, with all their columns; one pass and no shuffle."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = describe(batch.column("text"))
            yield batch.filter(pa.array(~base_failed(stats) & (model.probability(features(stats)) >= 0.5)))

    return docs.mapInArrow(select, docs.schema)
