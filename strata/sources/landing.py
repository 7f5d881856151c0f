"""Reading landed tables with their declared schemas.

Each landed table is read as Parquet under ``<source_dir>/<name>.parquet`` with
its declared schema, and columns come back in declared order. A table without a declared
column is refused: Parquet would give NULLs for it. Column pruning and filter pushdown still reach the scan
because nothing here forces a projection of unused columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import schema


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    declared = schema.TABLE_SCHEMAS.get(name)
    reader = spark.read
    if declared is not None:
        missing = set(declared.fieldNames()) - set(reader.parquet(table_path(source_dir, name)).columns)
        if missing:
            raise ValueError(f"{table_path(source_dir, name)} lacks {', '.join(sorted(missing))}")
        reader = spark.read.schema(declared)
    df = reader.parquet(table_path(source_dir, name))
    if declared is not None:
        df = df.select(*declared.fieldNames())
    return df


def purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "customer_purchases")


def landing_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "landing_batches")


def purchase_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "purchase_feed")


def profile_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "profile_updates")


def score_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "score_requests")


def partner_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "partner_purchases")
