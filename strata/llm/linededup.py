"""Drop lines that appear in several documents, keeping them in the first one.

Lines are exploded and compared by a 128-bit hash of their key: the line without blanks at its
ends and with A-Z in lower case. A key of at least ``MIN_KEY_CHARS`` code points in at least
``min_documents`` documents loses all its lines except those in the smallest document id.
Only hashes and positions are shuffled to be compared; texts move once, to be put together again.
The repeated keys are stored as a table before lines are joined to them, so that adaptive execution can
split the join at a line that very many documents share.

Edge cases: NULL or empty text is one empty line and comes back empty. Rows with a NULL id keep all
their lines and take no part in the comparison. A repeated row counts as the same document and loses
the same lines; different texts must have different ids. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import stash

MIN_KEY_CHARS = 10
BLANKS = " \t\n\v\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def repeated_lines(docs: DataFrame, min_documents: int = 2) -> DataFrame:
    """doc_id and the sorted positions of the lines it loses."""
    lines = docs.where("doc_id is not null and text is not null").select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
    key = F.translate(F.btrim("line", F.lit(BLANKS)), UPPER, LOWER)
    keyed = lines.select("doc_id", "position", key.alias("key")).where(F.length("key") >= MIN_KEY_CHARS)
    hashed = keyed.select("doc_id", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    if min_documents <= 2:
        shared = hashed.groupBy("h1", "h2").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("other")).where("keeper < other")
    else:
        shared = hashed.select("h1", "h2", "doc_id").distinct().groupBy("h1", "h2").agg(F.min("doc_id").alias("keeper"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_documents)
    lost = hashed.join(stash(shared.select("h1", "h2", "keeper"), "repeated-lines"), ["h1", "h2"]).where("doc_id != keeper")
    return lost.groupBy("doc_id").agg(F.sort_array(F.collect_list("position")).alias("lost"))


def drop_repeated_lines(docs: DataFrame, min_documents: int = 2) -> DataFrame:
    """doc_id, the text that is left, n_lines before and n_dropped."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    joined = docs.join(repeated_lines(docs, min_documents), "doc_id", "left")

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, lost in zip(batch.column("text"), batch.column("lost")):
                text = text.as_py() or ""
                n_lines.append(text.count("\n") + 1)
                n_dropped.append(0)
                if lost.is_valid:
                    lines = np.array(text.split("\n"), dtype=object)
                    at = np.unique(lost.values.to_numpy())
                    n_dropped[-1] = len(at)
                    text = "\n".join(np.delete(lines, at))
                texts.append(text)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])

    return joined.mapInArrow(reassemble, "doc_id long, text string, n_lines long, n_dropped long")
