"""Customer profile jobs over the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import profiles
from strata.operators.silver import clean_filled_purchases, clean_purchases
from strata.session import run_dir
from strata.sources import landing, tables


def profile_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the whole change log to an empty customer table and return the visible customers.

    The stored table keeps each customer's winning change, deletes included, so later
    logs can be merged into it with ``profiles.merge_changes`` without older changes
    overwriting newer ones.
    """
    changes = landing.profile_updates(spark, source_dir)
    path = run_dir(spark, "customer_profiles") + "/customers"
    profiles.winning_changes(changes).write.mode("overwrite").parquet(path)
    return profiles.visible_profiles(spark.read.parquet(path))


def profile_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the validity-interval history, write it as a table and read it back."""
    changes = landing.profile_updates(spark, source_dir)
    path = run_dir(spark, "profile_history") + "/history"
    profiles.profile_history(changes).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def purchases_with_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = clean_purchases(landing.purchases(spark, source_dir))
    history = profiles.profile_history(landing.profile_updates(spark, source_dir))
    return profiles.attach_profile(clean, history)


def fill_missing_from_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a silver table whose missing ages, incomes and education levels come from profiles; read it back."""
    history = profiles.profile_history(landing.profile_updates(spark, source_dir))
    path = run_dir(spark, "filled_silver") + "/customer_purchases"
    tables.write_table(clean_filled_purchases(landing.purchases(spark, source_dir), history), path, ["income_category", "product_category"])
    return tables.read_table(spark, path)
