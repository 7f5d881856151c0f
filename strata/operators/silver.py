"""The silver transform: merge repeated deliveries, keep valid rows, add calendar parts and bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schema
from strata.operators.cleaning import deduplicate_records, keep_valid
from strata.operators.enrich import derive_columns
from strata.operators.profiles import fill_from_profile


def clean_purchases(bronze: DataFrame) -> DataFrame:
    """Silver rows from bronze rows.

    Rows equal on every column but the delivery metadata are one record, and its
    earliest delivery is kept (NULL equals NULL, NaN equals NaN, -0.0 equals 0.0).
    The validity rules only read record columns, so they are applied first: Catalyst
    pushes them into the scan and the de-duplicating aggregate sees fewer rows.
    """
    valid = keep_valid(bronze)
    records = deduplicate_records(
        valid,
        record_columns=schema.RECORD_COLUMNS,
        order_column="ingested_at",
        carry_columns=["batch_id"],
    )
    return derive_columns(records).select(*schema.SILVER_COLUMNS)


def model_rows(silver: DataFrame) -> DataFrame:
    """Silver rows usable for training: income and amount are not NaN."""
    return silver.where(~F.isnan("income") & ~F.isnan("purchase_amount"))


def clean_filled_purchases(bronze: DataFrame, history: DataFrame) -> DataFrame:
    """Silver rows as by :func:`clean_purchases`, after missing values were filled from profiles.

    Copies of a record miss the same values, so records with gaps are told apart before the
    copies are merged, and only they meet the profiles in a join.
    """
    gaps = F.col("age").isNull() | F.col("income").isNull() | F.col("education").isNull()
    whole = clean_purchases(bronze.where(~gaps)).withColumn("filled_columns", F.array().cast("array<string>"))
    open_ = deduplicate_records(bronze.where(gaps), schema.RECORD_COLUMNS, "ingested_at", ["batch_id"])
    filled = derive_columns(keep_valid(fill_from_profile(open_, history)))
    return whole.unionByName(filled.select(*schema.SILVER_COLUMNS, "filled_columns"))
