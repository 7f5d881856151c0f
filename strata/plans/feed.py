"""Partner feed jobs: bind lines to bronze types, quarantine failures, merge re-sent lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import feed
from strata.session import run_dir
from strata.sources import landing


def _bound(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.bind_lines(landing.purchase_feed(spark, source_dir))


def typed_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.typed_lines(_bound(spark, source_dir))


def quarantine_feed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected feed lines, written to a quarantine table and read back."""
    path = run_dir(spark, "feed_quarantine") + "/quarantine"
    feed.rejected_lines(_bound(spark, source_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feed_dedup_by_reference(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.dedup_by_reference(typed_ingest(spark, source_dir))


def feed_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.feed_quality(_bound(spark, source_dir))
