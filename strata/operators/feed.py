"""Partner feed lines: strict binding to bronze types, quarantine, merging re-sent lines, file quality.

Binding is a single projection of JVM-side regular expressions and ``try_`` casts,
so lines are typed inside whole-stage code generation without any Python in the
path. The first failing field, in binding order, names the rejection reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import schema
from strata.functions.parsing import BINDERS


def bind_lines(feed: DataFrame) -> DataFrame:
    """Feed lines with typed values ``_t_<field>`` and ``reason`` (NULL when every field binds)."""
    typed = {f"_t_{c}": BINDERS[t](c) for c, t in schema.FEED_VALUE_TYPES.items()}
    reason: Column | None = None
    raw: Column | None = None
    for c in schema.FEED_VALUE_TYPES:
        failed = F.col(f"_t_{c}").isNull()
        if reason is None:
            reason = F.when(failed, F.lit(f"bad_{c}"))
            raw = F.when(failed, F.col(c))
        else:
            reason = reason.when(failed, F.lit(f"bad_{c}"))
            raw = raw.when(failed, F.col(c))
    return feed.withColumns(typed).withColumns({"reason": reason, "raw_value": raw})


def typed_lines(bound: DataFrame) -> DataFrame:
    """Lines whose six fields all bind, with the bronze types."""
    return bound.where(F.col("reason").isNull()).select(
        *schema.FEED_KEY_COLUMNS,
        *[F.col(f"_t_{c}").alias(c) for c in schema.FEED_TYPED_COLUMNS[len(schema.FEED_KEY_COLUMNS) :]],
    )


def rejected_lines(bound: DataFrame) -> DataFrame:
    """Lines that fail, with the first failing field as ``reason`` and its raw text."""
    return bound.where(F.col("reason").isNotNull()).select(*schema.FEED_KEY_COLUMNS, "reason", "raw_value")


def dedup_by_reference(typed: DataFrame) -> DataFrame:
    """One record per ``external_ref``: the earliest received line, then smallest file, then line.

    A grouped ``min`` over a struct whose leading fields are the ordering keys; Spark
    merges it on each mapper before the shuffle, so a reference re-sent many times
    costs one partial row per mapper.
    """
    others = [c for c in typed.columns if c not in ("external_ref", "received_at", "feed_file", "line_no")]
    best = F.min(F.struct("received_at", "feed_file", "line_no", *others)).alias("_best")
    out = typed.groupBy("external_ref").agg(best, F.count(F.lit(1)).alias("copies"))
    return out.select(
        *[F.col(f"_best.{c}").alias(c) if c != "external_ref" else F.col(c) for c in typed.columns],
        "copies",
    )


def feed_quality(bound: DataFrame) -> DataFrame:
    """Per feed file: lines, bound and rejected lines, lines read twice, receipt span and top reason.

    Lines read twice are equal rows, so (file, line, reason) has one group per distinct line.
    Those groups are added up per (file, reason) and then per file: one scan and no join.
    """
    lines = bound.groupBy("feed_file", "line_no", "reason").agg(
        F.count(F.lit(1)).alias("_n"), F.min("received_at").alias("_first"), F.max("received_at").alias("_last")
    )
    by_reason = lines.groupBy("feed_file", "reason").agg(
        F.sum("_n").alias("_n"),
        F.count(F.lit(1)).alias("_distinct"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    rejected = F.col("reason").isNotNull()
    return by_reason.groupBy("feed_file").agg(
        F.sum("_n").alias("lines"),
        F.coalesce(F.sum(F.when(~rejected, F.col("_n"))), F.lit(0)).alias("bound"),
        F.coalesce(F.sum(F.when(rejected, F.col("_n"))), F.lit(0)).alias("rejected"),
        (F.sum("_n") - F.sum("_distinct")).alias("repeated"),
        F.min("_first").alias("first_received"),
        F.max("_last").alias("last_received"),
        F.min(F.when(rejected, F.struct((-F.col("_n")).alias("neg"), F.col("reason"))))["reason"].alias("top_reason"),
    )


def register_records(records: DataFrame, registered: DataFrame) -> DataFrame:
    """Feed records with the purchase and customer registered under their reference; NULL ids when there is none.

    A reference registered several times stands for its smallest purchase.
    """
    named = registered.where(F.col("purchase_id").isNotNull()).groupBy("external_ref")
    one = named.agg(F.min(F.struct("purchase_id", "customer_id")).alias("_r"))
    return records.join(one, "external_ref", "left").select("*", "_r.purchase_id", "_r.customer_id").drop("_r")


def new_purchases(records: DataFrame, bronze: DataFrame) -> DataFrame:
    """Registered records whose purchase is not in bronze yet, as bronze rows without a batch."""
    rows = records.where(F.col("purchase_id").isNotNull()).withColumns(
        {"batch_id": F.lit(None).cast("long"), "ingested_at": F.col("received_at")}
    )
    return rows.join(bronze.select("purchase_id"), "purchase_id", "left_anti").select(*schema.PURCHASE_COLUMNS)
