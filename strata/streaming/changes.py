"""A feed of what purchase deliveries change in silver, for tables that follow it.

Every delivery replaces its purchase's row in silver, or removes it when the new version is invalid. The feed
holds one row per delivery that changes something. The last change of a purchase tells what silver holds of it,
so the feed needs no state beside it: a run compares new deliveries with the feed and appends their changes in
one step. A run that breaks off leaves nothing behind, and repeated deliveries change nothing.

Deliveries of a purchase that landed before its last published change came too late to alter silver and are skipped.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import schema
from strata.operators.cleaning import all_pass, latest_version, purchase_rules
from strata.sources import tables

VALUE_COLUMNS = [c for c in schema.RECORD_COLUMNS if c != "purchase_id"]


def silver_changes(deliveries: DataFrame, published: DataFrame | None = None) -> DataFrame:
    """The inserts, updates and deletes that ``deliveries`` cause after those already ``published``."""
    values = F.struct(*VALUE_COLUMNS)
    held = F.when(all_pass(purchase_rules()), values)
    # Copies of a delivery are merged on the mappers, before any purchase's deliveries are ordered.
    versions = deliveries.groupBy("purchase_id", F.col("ingested_at").alias("changed_at")).agg(F.any_value(held).alias("held"))
    versions = versions.withColumn("new", F.lit(True))
    if published is not None:
        last = latest_version(published, "purchase_id", "changed_at")
        last = last.select("purchase_id", "changed_at", F.when(F.col("change") != "delete", values).alias("held"), F.lit(False).alias("new"))
        since = last.select("purchase_id", F.col("changed_at").alias("since"))
        later = versions.join(since, "purchase_id", "left").where("since IS NULL OR changed_at > since").drop("since")
        versions = later.unionByName(last)
    before = F.lag("held").over(Window.partitionBy("purchase_id").orderBy("changed_at"))
    same = reduce(and_, [F.col(f"held.{c}").eqNullSafe(F.col(f"before.{c}")) for c in VALUE_COLUMNS])
    was, is_ = F.col("before").isNotNull(), F.col("held").isNotNull()
    change = F.when(~was & is_, "insert").when(was & ~is_, "delete").when(was & is_ & ~same, "update")
    changes = versions.withColumn("before", before).withColumn("change", change).where("new AND change IS NOT NULL")
    return changes.select("purchase_id", "changed_at", "change", "held.*")


def publish_changes(spark: SparkSession, deliveries: DataFrame, feed_path: str) -> None:
    """Append the changes of deliveries that the feed does not have yet."""
    published = tables.load(spark, feed_path) if tables.table_exists(spark, feed_path) else None
    tables.append_rows(silver_changes(deliveries, published), feed_path)
