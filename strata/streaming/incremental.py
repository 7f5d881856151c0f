"""Incremental batch loads: append landing batches exactly once, merge deliveries into silver.

Bronze loading writes the pending loadable batches in one distributed job, split
on storage by batch, with dynamic partition overwrite: rewriting a batch replaces
exactly that batch's folder, so a re-run after a stop repeats nothing. A ledger
table records loaded batches and their row counts. A batch counts as loaded once
its ledger row exists: readers see only those batches, and the next run skips them.

Silver merging keeps, per purchase, the latest delivery seen so far, valid or
not. Each merge appends the newest version of its purchases to a log, without
rewriting what is stored; folding replaces the log by one row per purchase. Merging is a grouped ``max`` over (ingested_at, row), so it is associative,
commutative and idempotent: batches can be merged in any order, or twice, with
the same result. Silver is the valid part of that state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schema
from strata.operators.cleaning import all_pass, latest_version, purchase_rules
from strata.operators.enrich import derive_columns
from strata.session import stash
from strata.sources import tables

LEDGER_SCHEMA = "batch_id bigint, rows bigint"


def loadable_batches(batches: DataFrame) -> DataFrame:
    return batches.where(F.col("status").isin(schema.LOADABLE_STATUSES)).select("batch_id")


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    if tables.table_exists(spark, ledger_path):
        return spark.read.parquet(ledger_path)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def load_pending_batches(
    spark: SparkSession, landed: DataFrame, batches: DataFrame, bronze_path: str, ledger_path: str
) -> DataFrame:
    """Append every loadable, not yet recorded batch to bronze; return the ledger rows added."""
    done = read_ledger(spark, ledger_path).select("batch_id")
    pending = loadable_batches(batches).join(done, "batch_id", "left_anti")
    rows = landed.join(pending, "batch_id", "left_semi").select(*schema.PURCHASE_COLUMNS)
    staged = rows.withColumn("batch_id_part", F.col("batch_id").cast("string"))
    (
        tables.cluster_by_keys(staged, ["batch_id_part"]).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id_part")
        .parquet(bronze_path)
    )
    written = _stored_rows(spark, bronze_path).join(pending, "batch_id", "left_semi")
    added = stash(written.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")), "loaded-batches")
    added.write.mode("append").parquet(ledger_path)
    return added


def _stored_rows(spark: SparkSession, bronze_path: str) -> DataFrame:
    """All stored rows; the declared schema also reads a table that has no rows yet."""
    return spark.read.schema(schema.PURCHASE_SCHEMA).parquet(bronze_path).select(*schema.PURCHASE_COLUMNS)


def read_bronze(spark: SparkSession, bronze_path: str, ledger_path: str) -> DataFrame:
    """Rows of the batches in the ledger."""
    loaded = read_ledger(spark, ledger_path).select("batch_id")
    return _stored_rows(spark, bronze_path).join(loaded, "batch_id", "left_semi").select(*schema.PURCHASE_COLUMNS)


def merge_state(state: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """Latest delivery per purchase over the stored state and new deliveries."""
    rows = deliveries.select(*schema.PURCHASE_COLUMNS)
    if state is not None:
        rows = state.select(*schema.PURCHASE_COLUMNS).unionByName(rows)
    return latest_version(rows, "purchase_id", "ingested_at")


def merge_deliveries(spark: SparkSession, deliveries: DataFrame, log_path: str) -> None:
    """Merge deliveries into the stored state. Merging them again, or in another order, gives the same state."""
    tables.append_rows(merge_state(None, deliveries), log_path)


def read_state(spark: SparkSession, log_path: str) -> DataFrame:
    """The latest delivery of every purchase merged so far."""
    return merge_state(None, tables.load(spark, log_path))


def fold_state(spark: SparkSession, log_path: str) -> None:
    """Replace the log by one row per purchase, so that reads stay short after many merges."""
    tables.replace_table(spark, log_path, read_state(spark, log_path).write.parquet)


def silver_from_state(state: DataFrame) -> DataFrame:
    """Purchases whose latest delivery passes the validity rules, with silver columns."""
    return derive_columns(state.where(all_pass(purchase_rules()))).select(*schema.SILVER_COLUMNS)
