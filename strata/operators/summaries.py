"""Grouped summaries of the cleaned purchases (the gold layer) and related reports.

All of them are single ``groupBy().agg()`` plans over algebraic measures (count,
sum, mean, min, max, HyperLogLog sketches), so every mapper pre-aggregates its
rows before the shuffle. A hot key, such as the shared guest account, costs one
partial row per mapper, never a whole group in one task. Distinct counts are
planned by Spark as a two-level aggregate on (group, value) pairs, which spreads
a hot group over many tasks as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import schema
from strata.functions.labels import normalize_label


def summarize(df: DataFrame, keys: Sequence[str], measures: Sequence[Column]) -> DataFrame:
    """Group by ``keys`` and compute named measures; output is keys then measures, in order."""
    return df.groupBy(*keys).agg(*measures)


def product_analytics(df: DataFrame, distinct_column: str = "age", rsd: float = 0.05) -> DataFrame:
    """Per product category: count, mean amount, revenue and a sketch of distinct ``distinct_column``.

    The gold table's published column is named ``unique_customers`` but estimates
    distinct ages; the counted column is a parameter and the name is kept for
    compatibility with existing readers of that table.
    """
    return summarize(
        df,
        ["product_category"],
        [
            F.count(F.lit(1)).alias("total_purchases"),
            F.avg("purchase_amount").alias("avg_purchase_amount"),
            F.sum("purchase_amount").alias("total_revenue"),
            F.approx_count_distinct(distinct_column, rsd).alias("unique_customers"),
        ],
    )


def customer_analytics(df: DataFrame) -> DataFrame:
    return summarize(
        df,
        ["age_group", "income_category"],
        [
            F.count(F.lit(1)).alias("total_purchases"),
            F.avg("purchase_amount").alias("avg_purchase_amount"),
            F.sum("purchase_amount").alias("total_revenue"),
        ],
    )


def time_analytics(df: DataFrame) -> DataFrame:
    return summarize(
        df,
        ["purchase_year", "purchase_month"],
        [
            F.count(F.lit(1)).alias("total_purchases"),
            F.sum("purchase_amount").alias("monthly_revenue"),
            F.avg("purchase_amount").alias("avg_purchase_amount"),
        ],
    )


def _statistics(df: DataFrame, key: str) -> DataFrame:
    return summarize(
        df,
        [key],
        [
            F.avg("income").alias("avg_income"),
            F.avg("purchase_amount").alias("avg_purchase"),
            F.count(F.lit(1)).alias("customer_count"),
        ],
    )


def age_statistics(df: DataFrame) -> DataFrame:
    return _statistics(df, "age_group")


def education_statistics(df: DataFrame) -> DataFrame:
    return _statistics(df, "education")


def normalized_product_analytics(df: DataFrame) -> DataFrame:
    """Product summary over canonical category labels, with an exact distinct customer count."""
    normed = df.withColumn(
        "product_category_norm", normalize_label("product_category", schema.PRODUCT_CATEGORIES)
    )
    return summarize(
        normed,
        ["product_category_norm"],
        [
            F.count(F.lit(1)).alias("total_purchases"),
            F.avg("purchase_amount").alias("avg_purchase_amount"),
            F.sum("purchase_amount").alias("total_revenue"),
            F.count_distinct("customer_id").alias("customers"),
        ],
    )


def distinct_customers_by_category(df: DataFrame, guest_id: int = schema.GUEST_CUSTOMER_ID) -> DataFrame:
    return summarize(
        df,
        ["product_category"],
        [
            F.count(F.lit(1)).alias("purchases"),
            F.count_distinct("customer_id").alias("customers"),
            F.count_if(F.col("customer_id") == guest_id).alias("guest_purchases"),
            F.count_if(F.col("customer_id").isNull()).alias("unknown_purchases"),
        ],
    )


def approx_customers_by_month(df: DataFrame, rsd: float = 0.05) -> DataFrame:
    """Per purchase month: exact purchases and a HyperLogLog++ estimate of distinct customers."""
    return summarize(
        df,
        ["purchase_year", "purchase_month"],
        [
            F.count(F.lit(1)).alias("purchases"),
            F.approx_count_distinct("customer_id", rsd).alias("est_customers"),
        ],
    )


def category_month_revenue(df: DataFrame) -> DataFrame:
    return summarize(
        df,
        ["product_category", "purchase_year", "purchase_month"],
        [
            F.count(F.lit(1)).alias("purchases"),
            F.sum("purchase_amount").alias("revenue"),
        ],
    )


def customer_totals(df: DataFrame) -> DataFrame:
    return summarize(
        df,
        ["customer_id"],
        [
            F.count(F.lit(1)).alias("purchases"),
            F.sum("purchase_amount").alias("total_spent"),
            F.min("purchase_date").alias("first_purchase"),
            F.max("purchase_date").alias("last_purchase"),
            F.count_distinct("product_category").alias("categories"),
        ],
    )


def revenue_by_source_system(clean: DataFrame, batches: DataFrame) -> DataFrame:
    """Cleaned revenue per landing source system and purchase year.

    The manifest has one row per batch and is joined to a per-(batch, year)
    pre-aggregate of the purchases: the fact rows are reduced on each mapper before
    anything is shuffled, and the join sees one row per batch and year. Adaptive
    execution broadcasts the manifest only when its measured size is small. The distinct batch count is then exact because every
    pre-aggregated row belongs to exactly one batch.
    """
    per_batch = clean.groupBy("batch_id", "purchase_year").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("purchase_amount").alias("revenue"),
    )
    manifest = batches.select("batch_id", "source_system")
    joined = per_batch.join(manifest, "batch_id", "left")
    return joined.groupBy("source_system", "purchase_year").agg(
        F.sum("purchases").alias("purchases"),
        F.sum("revenue").alias("revenue"),
        F.count_distinct("batch_id").alias("batches"),
    )
