"""Erasing customers, writes that break off at any step, and pointers to table versions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata import schema
from strata.operators import profiles
from strata.operators.silver import clean_purchases
from strata.plans import layers, upkeep
from strata.session import run_dir
from strata.sources import landing, tables
from tests.compare import rows_of_spark, unmatched


def stored_files(path: str) -> set[str]:
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_erasure_rewrites_only_files_with_erased_rows(spark):
    path = run_dir(spark, "t_erase") + "/table"
    rows = spark.range(1000).select(F.col("id"), F.when(F.col("id") % 2 == 0, "phd").otherwise("master").alias("education"))
    tables.write_table(rows, path, ["education"])
    tables.append_rows(spark.createDataFrame([(None, "phd"), (5, None)], "id long, education string"), path, ["education"])
    before = stored_files(path)
    doomed = spark.createDataFrame([(4,), (10,), (2000,), (None,)], "id long")
    assert tables.erase_rows(spark, path, doomed) == []
    after = stored_files(path)
    assert tables.read_table(spark, path).count() == 1000
    assert spark.read.parquet(*after).where(F.col("id").isin(4, 10)).count() == 0
    assert any("education_part=master" in x for x in before & after) and len(before - after) == 1
    assert tables.erase_rows(spark, path, doomed) == [] and stored_files(path) == after


def no_exchange(*_):
    raise AssertionError("rows are sent to other tasks before they are written")


def test_erasure_writes_the_rest_where_it_is_read(spark, monkeypatch):
    path = run_dir(spark, "t_rest") + "/table"
    tables.write_table(spark.range(100).withColumn("education", F.lit("phd")), path, ["education"])
    monkeypatch.setattr(tables, "cluster_by_keys", no_exchange)
    assert tables.erase_rows(spark, path, spark.range(40)) == []
    assert sorted(r.id for r in tables.read_table(spark, path).collect()) == list(range(40, 100))


def test_files_of_other_runs_are_named_and_not_removed(spark, monkeypatch):
    path = run_dir(spark, "t_owner") + "/table"
    tables.write_table(spark.range(10), path)
    tables.write_table(spark.range(20), path)
    monkeypatch.setattr(tables, "_written", set())
    before = stored_files(path)
    left = tables.erase_rows(spark, path, spark.range(5))
    assert len(left) >= 2 and before <= stored_files(path)
    assert sorted(r.id for r in tables.read_table(spark, path).collect()) == list(range(5, 20))


def test_deleted_customers_leave_no_stored_row(spark, odd_dir):
    landed = landing.purchases(spark, odd_dir)
    store = layers.new_store(spark, "t_erase_store")
    layers.land_bronze(spark, landed, store)
    layers.write_summaries(spark, layers.refine_silver(spark, store), store)
    doomed = profiles.winning_changes(landing.profile_updates(spark, odd_dir)).where("op = 'delete'").select("customer_id")
    assert not landed.join(doomed, "customer_id", "left_semi").isEmpty()
    assert upkeep.erase_customers(spark, store, doomed) == []
    rest = landed.join(doomed, "customer_id", "left_anti").select(*schema.PURCHASE_COLUMNS)
    assert rows_of_spark(tables.read_table(spark, store.bronze, schema.PURCHASE_SCHEMA)) == rows_of_spark(rest)
    silver = clean_purchases(rest)
    assert rows_of_spark(tables.read_table(spark, store.silver, layers.SILVER_SCHEMA)) == rows_of_spark(silver)
    for name, build in layers.GOLD_SUMMARIES.items():
        assert unmatched(rows_of_spark(tables.load(spark, store.gold(name))), rows_of_spark(build(silver)), 9) == ([], [])
    for path in (store.bronze, store.silver, store.silver_staged):
        assert spark.read.parquet(*stored_files(path)).join(doomed, "customer_id", "left_semi").isEmpty()


def test_a_drill_writes_rows_where_they_are_read(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(tables, "cluster_by_keys", no_exchange)
    assert upkeep.interrupted_refresh(spark, odd_dir).count() == 7


def test_a_drill_finds_old_tables_after_failures(spark, odd_dir):
    landed = landing.purchases(spark, odd_dir)
    rows = {r.table_name: r for r in upkeep.interrupted_refresh(spark, odd_dir).collect()}
    old, new = landed.where("ingested_at < timestamp'2025-01-01 00:00:00'"), landed
    want = {"bronze": (old.count(), new.count())}
    want |= {name: (clean_purchases(old).count(), clean_purchases(new).count()) for name in ("silver", *layers.GOLD_SUMMARIES)}
    assert {name: (r.purchases_before, r.purchases_after_retry) for name, r in rows.items()} == want
    assert all(r.purchases_before == r.purchases_after_failure for r in rows.values())


def test_readers_find_a_whole_table_at_every_step(spark, monkeypatch):
    """A write that ends between any two steps leaves the table of before; the next one completes."""
    path = run_dir(spark, "t_steps") + "/table"
    tables.write_table(spark.range(3), path)
    for step in ("_write_version", "_publish"):
        with monkeypatch.context() as patch:
            patch.setattr(tables, step, lambda *_: (_ for _ in ()).throw(OSError("gone")))
            with pytest.raises(OSError, match="gone"):
                tables.write_table(spark.range(9), path)
        assert tables.read_table(spark, path).count() == 3
    # A pointer whose writer ended before its content was stored.
    open(f"{path}/{tables.POINTERS}/{99:012d}", "w").close()
    assert tables.read_table(spark, path).count() == 3
    tables.write_table(spark.range(9), path)
    assert tables.read_table(spark, path).count() == 9
    unfinished = path + "-unfinished"
    with pytest.raises(upkeep.BrokenOff):
        tables.replace_table(spark, unfinished, upkeep._break_off(spark.range(50)))
    assert not tables.table_exists(spark, unfinished) and stored_files(unfinished) == set()
