"""Keeping a store sound: erasing customers on request, and replacing tables when writes break off."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schema
from strata.operators import profiles
from strata.operators.silver import clean_purchases
from strata.plans import layers
from strata.session import run_dir, stash
from strata.sources import landing, tables


def erase_customers(spark: SparkSession, store: layers.Store, customers: DataFrame) -> list[str]:
    """Erase all purchases of the customers in the only column of ``customers`` from bronze, silver and gold.

    Only files that hold such purchases are rewritten. The summaries are built again from what is left of silver.
    Returns stored files and folders that other runs wrote and whose owner must remove them.
    """
    left = []
    for path in (store.bronze, store.silver_staged, store.silver):
        left += tables.erase_rows(spark, path, customers)
    layers.write_summaries(spark, tables.read_table(spark, store.silver, layers.SILVER_SCHEMA), store)
    return left


def erase_deleted_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a store, erase every customer whose profile was deleted, and return bronze as stored afterwards."""
    store = layers.new_store(spark, "erasure")
    layers.land_bronze(spark, landing.purchases(spark, source_dir), store)
    layers.write_summaries(spark, layers.refine_silver(spark, store), store)
    newest = profiles.winning_changes(landing.profile_updates(spark, source_dir))
    erase_customers(spark, store, stash(newest.where("op = 'delete'").select("customer_id"), "deleted-customers"))
    return tables.read_table(spark, store.bronze, schema.PURCHASE_SCHEMA)


class BrokenOff(RuntimeError):
    """A write ended after a part of its rows."""


def _break_off(rows: DataFrame) -> Callable[[str], None]:
    """A write that stores about half of the rows and then fails, as a job whose cluster goes away does."""

    def write(folder: str) -> None:
        rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == 0).write.parquet(folder)
        raise BrokenOff(folder)

    return write


def interrupted_refresh(spark: SparkSession, source_dir: str, before: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """A recovery drill: replace every table of an earlier refresh while each write breaks off once, then retry.

    Returns per table the purchases that a reader finds in the store as of ``before``, after the failures, and after
    the retries.
    """
    store = layers.Store(run_dir(spark, "recovery_drill"))
    landed = landing.purchases(spark, source_dir)

    def contents(rows: DataFrame) -> dict[str, tuple[str, DataFrame, list[str]]]:
        silver = stash(clean_purchases(rows), "drill-silver", {"compression": "zstd"})
        summaries = {name: (store.gold(name), build(silver), []) for name, build in layers.GOLD_SUMMARIES.items()}
        return {"bronze": (store.bronze, rows, layers.BRONZE_SPLIT), "silver": (store.silver, silver, layers.SILVER_SPLIT)} | summaries

    def purchases(path: str) -> int:
        rows = tables.read_table(spark, path)
        counted = next((c for c in ("total_purchases", "customer_count") if c in rows.columns), None)
        return int(rows.agg(F.sum(counted) if counted else F.count(F.lit(1))).first()[0] or 0)

    found: dict[str, list[int]] = {}
    for name, (path, rows, split) in contents(landed.where(F.col("ingested_at") < F.lit(before).cast("timestamp"))).items():
        tables.write_table(rows, path, split, rebalance=False)
        found[name] = [purchases(path)]
    refreshed = contents(landed)
    for name, (path, rows, _) in refreshed.items():
        try:
            tables.replace_table(spark, path, _break_off(rows))
        except BrokenOff:
            found[name].append(purchases(path))
    for name, (path, rows, split) in refreshed.items():
        tables.write_table(rows, path, split, rebalance=False)
        found[name].append(purchases(path))
    return spark.createDataFrame([(name, *counts) for name, counts in found.items()], "table_name string, purchases_before bigint, purchases_after_failure bigint, purchases_after_retry bigint")
