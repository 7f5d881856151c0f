"""Incremental loads resume cleanly; silver merges are order-independent and idempotent."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.plans import reference_sql as sql
from strata.session import run_dir
from strata.sources import landing
from strata.streaming import incremental
from tests.compare import assert_same, duck, rows_of_spark


def test_stop_and_resume_loads_each_batch_once(spark, odd_dir):
    folder = run_dir(spark, "t_incremental")
    bronze, ledger = f"{folder}/bronze", f"{folder}/ledger"
    landed = landing.purchases(spark, odd_dir)
    batches = landing.landing_batches(spark, odd_dir)
    # A stop after the first half of the manifest, then a restart, then a repeated run.
    incremental.load_pending_batches(spark, landed, batches.where(F.col("batch_id") % 2 == 0), bronze, ledger)
    incremental.load_pending_batches(spark, landed, batches, bronze, ledger)
    again = incremental.load_pending_batches(spark, landed, batches, bronze, ledger)
    assert again.count() == 0
    assert_same(incremental.read_bronze(spark, bronze, ledger), duck(odd_dir), sql.INCREMENTAL_BRONZE_LOAD)
    recorded = spark.read.parquet(ledger)
    assert recorded.count() == recorded.select("batch_id").distinct().count()
    per_batch = {r.batch_id: r.rows for r in recorded.collect()}
    landed_counts = {r.batch_id: r["count"] for r in landed.groupBy("batch_id").count().collect()}
    assert all(per_batch[b] == landed_counts[b] for b in per_batch)


def test_silver_merge_in_any_order_and_twice(spark, odd_dir):
    landed = landing.purchases(spark, odd_dir)
    ids = sorted(r.batch_id for r in landed.select("batch_id").distinct().collect())
    state = None
    for b in reversed(ids):
        state = incremental.merge_state(state, landed.where(F.col("batch_id") == b))
        state = state.checkpoint()
    state = incremental.merge_state(state, landed.where(F.col("batch_id") == ids[0]))
    assert_same(incremental.silver_from_state(state), duck(odd_dir), sql.SILVER_MERGE_UPSERT)
    one_go = incremental.silver_from_state(incremental.merge_state(None, landed))
    assert rows_of_spark(one_go) == rows_of_spark(incremental.silver_from_state(state))
