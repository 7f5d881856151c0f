"""Row-level refinement reports over the landed purchases: cleaning steps one at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import schema
from strata.functions.labels import normalize_label
from strata.operators import cleaning
from strata.operators.enrich import derive_columns as _derive
from strata.operators.silver import clean_purchases as _clean
from strata.session import run_dir
from strata.sources import landing


def derive_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed row with purchase year, month, income band and age band appended."""
    return _derive(landing.purchases(spark, source_dir))


def normalize_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical education and product category per landed row, NULL when unrecognisable."""
    df = landing.purchases(spark, source_dir)
    return df.select(
        "purchase_id",
        "ingested_at",
        normalize_label("education", schema.EDUCATION_LEVELS).alias("education_norm"),
        normalize_label("product_category", schema.PRODUCT_CATEGORIES).alias("product_category_norm"),
    )


def deduplicate(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.deduplicate(landing.purchases(spark, source_dir))


def filter_valid(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.keep_valid(landing.purchases(spark, source_dir))


def quarantine_invalid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows failing a validity rule, written to a quarantine table and read back."""
    rejected = cleaning.quarantine_invalid(landing.purchases(spark, source_dir))
    path = run_dir(spark, "quarantine_invalid") + "/quarantine"
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def drop_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.drop_missing(landing.purchases(spark, source_dir), ["age", "income", "purchase_amount"])


def filter_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.filter_nulls(landing.purchases(spark, source_dir), "purchase_date")


def latest_purchase_version(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.latest_version(landing.purchases(spark, source_dir), "purchase_id", "ingested_at")


def clean_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The silver rows computed from the landed purchases."""
    return _clean(landing.purchases(spark, source_dir))
