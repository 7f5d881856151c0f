"""Operational reports over the landed purchases: repeats, lateness, batches and profiles.

Each report is one aggregate plan. Where a report needs distinct rows first, the
distinct step is itself an aggregate with a partial map-side step, and the
second level is algebraic, so a hot batch or customer never lands whole in a
single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import schema
from strata.functions.timing import MICROS_PER_DAY, delay_micros
from strata.operators.cleaning import Rule, all_pass, purchase_rules

#: Partitions that the rows of one input split are grouped in.
PARTS_PER_SPLIT = 16


def duplicate_report(df: DataFrame) -> DataFrame:
    """One row measuring exact copies, re-deliveries and corrected purchases.

    Every grouping involved (whole row, record, purchase) contains ``purchase_id``, so
    the rows are hash-partitioned by it once and the three nested aggregates then run
    without further exchanges. The number of partitions follows the size of the input, so a task's
    three tables of groups stay as small as they are.
    """
    cols = df.columns
    record_cols = [c for c in cols if c not in schema.DELIVERY_COLUMNS]
    by_purchase = df.repartition(PARTS_PER_SPLIT * df.rdd.getNumPartitions(), "purchase_id")
    rows = by_purchase.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    records = rows.groupBy(*record_cols).agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("rows")
    )
    purchases = records.groupBy("purchase_id").agg(
        F.sum("copies").alias("copies"),
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("records"),
    )
    totals = purchases.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("distinct_records"),
        F.count("purchase_id").alias("distinct_purchases"),
        F.count_if(F.col("records") >= 2).alias("corrected_purchases"),
    )
    return totals.select(
        "total_rows",
        "distinct_rows",
        "distinct_records",
        "distinct_purchases",
        (F.col("total_rows") - F.col("distinct_rows")).alias("exact_copy_rows"),
        (F.col("distinct_rows") - F.col("distinct_records")).alias("redelivered_rows"),
        "corrected_purchases",
    )


def late_arrival_report(
    df: DataFrame,
    first_day: str = "2020-01-01",
    last_day: str = "2024-12-31",
    date_column: str = "purchase_date",
    arrival_column: str = "ingested_at",
) -> DataFrame:
    """Per purchase month: rows by arrival delay (<3 days, 3-30 days, later) and the longest delay."""
    d = F.col(date_column)
    delay = delay_micros(arrival_column, date_column)
    three, thirty = 3 * MICROS_PER_DAY, 30 * MICROS_PER_DAY
    in_span = df.where(d.between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return (
        in_span.withColumns(
            {"purchase_year": F.year(d), "purchase_month": F.month(d), "_delay": delay}
        )
        .groupBy("purchase_year", "purchase_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_delay") < three).alias("within_3_days"),
            F.count_if((F.col("_delay") >= three) & (F.col("_delay") < thirty)).alias("within_30_days"),
            F.count_if(F.col("_delay") >= thirty).alias("later"),
            F.floor(F.max("_delay") / F.lit(MICROS_PER_DAY)).cast("long").alias("max_delay_days"),
        )
    )


def row_quality_flags(late_days: int, rules: Sequence[Rule], business: Sequence[str]) -> dict[str, Column]:
    """Per-row quality flags as 0/1 or counts: ``_invalid``, ``_nulls`` (NULL business fields), ``_late``."""
    null_fields = sum((F.col(c).isNull().cast("long") for c in business), F.lit(0).cast("long"))
    late = F.col("purchase_date").isNotNull() & (
        delay_micros("ingested_at", "purchase_date") >= F.lit(late_days * MICROS_PER_DAY)
    )
    return {
        "_invalid": (~all_pass(rules)).cast("long"),
        "_nulls": null_fields,
        "_late": late.cast("long"),
    }


def batch_quality_report(
    df: DataFrame,
    late_days: int = 7,
    rules: Sequence[Rule] | None = None,
    business: Sequence[str] = schema.BUSINESS_COLUMNS,
) -> DataFrame:
    """Per landing batch: rows, exact copies, invalid rows, NULL business fields and late rows.

    Level one merges identical rows (whole-row grouping, partial on each mapper) and
    scores each distinct row once; level two sums per batch. Both levels are
    algebraic, so a batch holding a large share of all rows is still spread over
    many tasks.
    """
    rules = purchase_rules() if rules is None else rules
    scored = df.withColumns(row_quality_flags(late_days, rules, business))
    distinct_rows = scored.groupBy(*df.columns, "_invalid", "_nulls", "_late").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return distinct_rows.groupBy("batch_id").agg(
        F.sum("_n").alias("rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("exact_copies"),
        F.sum(F.col("_n") * F.col("_invalid")).alias("invalid_rows"),
        F.sum(F.col("_n") * F.col("_nulls")).alias("null_fields"),
        F.sum(F.col("_n") * F.col("_late")).alias("late_rows"),
    )


def load_reconciliation(purchases: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch in either table: manifest status and source, landed rows, distinct purchases, loadability."""
    landed = purchases.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_distinct("purchase_id").alias("distinct_purchases"),
    )
    manifest = batches.select("batch_id", "status", "source_system")
    joined = manifest.join(landed, "batch_id", "full_outer")
    return joined.select(
        "batch_id",
        "status",
        "source_system",
        F.coalesce("landed_rows", F.lit(0)).cast("long").alias("landed_rows"),
        F.coalesce("distinct_purchases", F.lit(0)).cast("long").alias("distinct_purchases"),
        F.coalesce(F.col("status").isin(schema.LOADABLE_STATUSES), F.lit(False)).alias("loadable"),
    )


def column_profile(df: DataFrame, columns: Sequence[str] = ("age", "income", "purchase_amount")) -> DataFrame:
    """One pass: per numeric column, rows, NULLs, NaNs and min/max/mean over proper values."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        proper = F.when(~F.isnan(x), x)
        aggs += [
            F.count_if(x.isNull()).alias(f"_null{i}"),
            F.count_if(F.isnan(x)).alias(f"_nan{i}"),
            F.min(proper).alias(f"_min{i}"),
            F.max(proper).alias(f"_max{i}"),
            F.avg(proper).alias(f"_mean{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("_rows").alias("row_count"),
                F.col(f"_null{i}").alias("null_count"),
                F.col(f"_nan{i}").alias("nan_count"),
                F.col(f"_min{i}").alias("min_value"),
                F.col(f"_max{i}").alias("max_value"),
                F.col(f"_mean{i}").alias("mean_value"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return one.select(F.inline(rows))


def refunds_by_month(records: DataFrame) -> DataFrame:
    """Per purchase month: refund records (negative amount), refunded total and distinct customers.

    ``records`` are landed purchases reduced to one row per record, so a re-delivered
    refund counts once. The silver rules drop refunds; this report keeps them visible.
    """
    refunds = records.where(F.col("purchase_amount") < 0)
    return (
        refunds.withColumns({"purchase_year": F.year("purchase_date"), "purchase_month": F.month("purchase_date")})
        .groupBy("purchase_year", "purchase_month")
        .agg(
            F.count(F.lit(1)).alias("refunds"),
            (-F.sum("purchase_amount")).alias("refunded_amount"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def late_arrivals_by_source(purchases: DataFrame, batches: DataFrame, late_days: int = 30) -> DataFrame:
    """Per landing source system: landed rows with a purchase date, rows landing ``late_days`` or more
    after the start of that date, and the longest delay in whole days.

    Rows are pre-aggregated per batch before the manifest join, so the join sees one
    row per batch; rows of batches missing from the manifest form the NULL source.
    """
    dated = purchases.where(F.col("purchase_date").isNotNull()).withColumn(
        "_delay", delay_micros("ingested_at", "purchase_date")
    )
    per_batch = dated.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("_delay") >= F.lit(late_days * MICROS_PER_DAY)).alias("_late"),
        F.max("_delay").alias("_max"),
    )
    joined = per_batch.join(batches.select("batch_id", "source_system"), "batch_id", "left")
    return joined.groupBy("source_system").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_late").cast("long").alias("late_rows"),
        F.floor(F.max("_max") / F.lit(MICROS_PER_DAY)).cast("long").alias("max_delay_days"),
    )


def label_variants(df: DataFrame, columns: dict) -> DataFrame:
    """Per label column, canonical value and raw spelling: how many rows carry that spelling.

    ``columns`` maps a column to its canonical labels. The canonical value is NULL for
    spellings that do not normalise to a known label. One scan, unpivoted, and one
    aggregate pre-combined on each mapper.
    """
    from strata.functions.labels import normalize_label

    unpivoted = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        normalize_label(F.col(c), allowed).alias("canonical"),
                        F.col(c).alias("raw_value"),
                    )
                    for c, allowed in columns.items()
                ]
            )
        )
    )
    return unpivoted.groupBy("column_name", "canonical", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def customer_rfm(silver: DataFrame, landed: DataFrame) -> DataFrame:
    """Per known customer: days since the last purchase, purchases and spend.

    Recency is measured at the landing cutoff, the UTC day of the latest ``ingested_at``
    in the landed rows, and purchase dates after that day (future-dated errors) are not
    counted as a last purchase. The cutoff is a scalar subquery evaluated once on the
    cluster; nothing is collected.
    """
    cutoff = landed.agg(
        F.date_from_unix_date(F.floor(F.max(F.unix_micros("ingested_at")) / F.lit(MICROS_PER_DAY)).cast("int"))
    ).scalar()
    per_customer = (
        silver.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max(F.when(F.col("purchase_date") <= cutoff, F.col("purchase_date"))).alias("last_purchase"),
            F.count(F.lit(1)).alias("purchases"),
            F.sum("purchase_amount").alias("spend"),
        )
    )
    return per_customer.select(
        "customer_id",
        "last_purchase",
        F.datediff(cutoff, F.col("last_purchase")).alias("recency_days"),
        "purchases",
        "spend",
    )
