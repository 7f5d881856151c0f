"""Mix sources to target weights by weighted sampling without replacement.

Each document draws an exponential key divided by its weight (the score of the quality trees, if the
caller gives them); within a source, smaller keys come first. A source's target is met by as many
complete epochs as fit, then by the documents whose running total of words in key order stays
within the rest, the last one included when that comes closer to the target.

The running total is taken in slices of the key, so a source with a third of all rows is spread
over many tasks; the totals of the slices are one small table. Keys come from a hash of the
document id and a seed: reruns agree.

Edge cases: NULL text has no words and is never taken; a NULL source is a source of its own, after
all others; ties in the key are broken by document id; an empty table gives an empty mix. Rows that
repeat a document id are separate copies with the same key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.boosting import Trees
from strata.llm.quality import features
from strata.llm.textarrays import slices
from strata.llm.textstats import describe
from strata.session import stash

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
SLICE_ROWS = 10_000
BROADCAST_SOURCES = 100_000
LEAST_WEIGHT = 0.1


def _measured(docs: DataFrame, size: str, weight: str, quality: Trees | None) -> DataFrame:
    """Add the size in words, and as weight the score that the quality trees give the text, at least ``LEAST_WEIGHT``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if quality:
                stats = describe(batch.column("text"))
                more = [stats["n_words"], np.maximum(quality.probability(features(stats)), LEAST_WEIGHT)]
            else:
                counts = [np.diff(texts.words()[2]) for texts in slices(batch.column("text"))]
                more = [np.concatenate([np.zeros(0, np.int64), *counts]), np.ones(len(batch))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, more)], [*batch.schema.names, size, weight])

    return docs.mapInArrow(measure, T.StructType([*docs.schema, T.StructField(size, T.LongType()), T.StructField(weight, T.DoubleType())]))


def sizes(docs: DataFrame, quality: Trees | None = None) -> DataFrame:
    """doc_id, source, size in words, and weight: the text's quality, or 1 without a model of it."""
    wanted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
    return _measured(wanted, "size", "weight", quality).drop("text")


def targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per source its size, number of rows and target in words.

    Sources in code point order take the weights in turn and share all words by them. A source stops
    at ``max_epochs`` times its size; what it can't take is shared again among the others. Sources
    ordered by limit per weight reach their limit in that order, so running totals find them.
    """
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    share = by_source.withColumn("share", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    share = share.withColumn("limit", max_epochs * F.col("source_size"))
    fill = Window.orderBy(F.col("limit") / F.col("share"), F.col("source").asc_nulls_last())
    before, all_rows = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left_words = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    left_share = F.sum("share").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    share = share.withColumn("level", left_words / left_share).withColumn("full", F.col("level") * F.col("share") >= F.col("limit"))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("share"), F.col("source").isNull(), "source", "level"))).over(all_rows)["level"]
    return share.select("source", "source_size", "rows", F.when(F.col("full"), F.col("limit").cast("double")).otherwise(level * F.col("share")).alias("target"))


def _key(doc_id: Column, weight: Column, seed: int) -> Column:
    """The exponential key over the weight, mapped in order onto 0 to 1 so that no part gets over 1 / LEAST_WEIGHT times its share."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id.cast("long"), F.lit(seed)), 11).cast("double") + 1) * F.lit(2.0**-53)
    return 1 - F.exp(F.log(uniform) * LEAST_WEIGHT / weight)


def mix(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """Add source_size, target, epochs, whether the document is chosen once more, and taken (its words in the mix, repeats counted)."""
    goal = targets(sized, weights, max_epochs)
    rows = sized.withColumn("key", _key(F.col("doc_id"), F.col("weight"), seed))
    joined = rows.join(goal, rows["source"].eqNullSafe(goal["source"])).drop(goal["source"])
    parts = F.ceil(F.col("rows") / SLICE_ROWS)
    joined = joined.withColumn("slice", F.least(F.floor(F.col("key") * parts), parts - 1))
    totals = joined.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(F.col("source").alias("of"), F.col("slice").alias("part"), F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("before"))
    placed = joined.join(totals, joined["source"].eqNullSafe(totals["of"]) & (joined["slice"] == totals["part"])).drop("of", "part")
    running = Window.partitionBy("source", "slice").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.col("before") + F.sum("size").over(running)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - epochs * F.col("source_size")
    placed = placed.withColumn("epochs", epochs.cast("int")).withColumn("chosen", (end - F.col("size") / 2 <= rest) & (rest > 0))
    return placed.withColumn("taken", F.col("size") * (F.col("epochs") + F.col("chosen").cast("int"))).drop("rows", "slice", "before")


def repeat_documents(docs: DataFrame, quality: Trees | None = None, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """The mixed corpus: every document as many times as the mix takes it, with all its columns.

    The chosen documents of a source are those up to a last key, so the texts need no join by document:
    only one row per source is joined, by broadcast while there are at most ``BROADCAST_SOURCES``.
    """
    mixed = mix(stash(sizes(docs, quality), "document-sizes"), weights, max_epochs, seed)
    last = F.max(F.when(F.col("chosen"), F.struct("key", "doc_id"))).alias("__last")
    cuts = stash(mixed.groupBy(F.col("source").alias("__source")).agg(F.max("epochs").alias("__epochs"), last), "source-cuts")
    if cuts.count() <= BROADCAST_SOURCES:
        cuts = F.broadcast(cuts)
    measured = _measured(docs, "__size", "__weight", quality)
    joined = measured.join(cuts, measured["source"].cast("string").eqNullSafe(cuts["__source"]))
    key = _key(F.col("doc_id"), F.col("__weight"), seed)
    chosen = (key < F.col("__last.key")) | ((key == F.col("__last.key")) & (F.coalesce("doc_id", F.col("__last.doc_id")) <= F.col("__last.doc_id")))
    times = F.when(F.col("__size") > 0, F.col("__epochs") + F.coalesce(chosen, F.lit(False)).cast("int")).otherwise(0)
    return joined.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), times))).select(docs.columns)
