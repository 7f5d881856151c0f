"""Partitioned writes, byte-exact round trips, schema-checked overwrite and compaction."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata import schema
from strata.plans import layers
from strata.session import run_dir
from strata.sources import landing, tables
from tests.compare import rows_of_spark

# Made-up education labels that directory names cannot hold as they are.
ODD_LABELS = [None, "", " ", "phd", "PhD", "a/b", "x=y", "line\nbreak", "tab\t", "é数据", "%41", "L" * 3000]


def _rows():
    return [
        (i, 1, 30, 1000.0, label, 5.0, dt.date(2021, 1, 1), "food", 1, dt.datetime(2021, 1, 2))
        for i, label in enumerate(ODD_LABELS)
    ] * 3


def test_partitioned_round_trip_is_byte_exact(spark):
    df = spark.createDataFrame(_rows(), schema.PURCHASE_SCHEMA)
    path = run_dir(spark, "t_roundtrip") + "/bronze"
    tables.write_table(df, path, ["education"])
    back = tables.read_table(spark, path, schema.PURCHASE_SCHEMA)
    assert back.columns == schema.PURCHASE_COLUMNS
    assert rows_of_spark(back) == rows_of_spark(df)
    assert set(tables.load(spark, path).columns) >= {"education_part"}


def test_overwrite_replaces_contents_and_schema(spark):
    path = run_dir(spark, "t_overwrite") + "/t"
    tables.write_table(spark.range(5).withColumn("extra", F.lit(1)), path)
    df = spark.createDataFrame(_rows(), schema.PURCHASE_SCHEMA)
    tables.write_table(df, path, ["education"])
    back = tables.load(spark, path)
    assert "extra" not in back.columns and back.count() == df.count()


def test_schema_checked_write_refuses_other_schema(spark):
    path = run_dir(spark, "t_checked") + "/gold"
    tables.write_schema_checked(spark, spark.range(3), path)
    with pytest.raises(tables.SchemaMismatch):
        tables.write_schema_checked(spark, spark.range(3).withColumn("x", F.lit(1)), path)
    assert tables.load(spark, path).count() == 3
    tables.write_schema_checked(spark, spark.range(7), path)
    assert tables.load(spark, path).count() == 7


def test_compaction_keeps_rows_and_never_adds_files(spark):
    df = spark.createDataFrame(_rows(), schema.PURCHASE_SCHEMA).repartition(6)
    root = run_dir(spark, "t_compact")
    src, dst = f"{root}/src", f"{root}/dst"
    df.withColumn("education_part", tables.storage_key("education")).write.partitionBy("education_part").parquet(src)
    before = {r[0]: r["files"] for r in tables.file_counts(spark, src).collect()}
    tables.compact(spark, src, dst, target_rows_per_file=2)
    after = {r[0]: r["files"] for r in tables.file_counts(spark, dst).collect()}
    assert after.keys() == before.keys()
    assert all(after[k] <= before[k] for k in before)
    assert rows_of_spark(tables.read_table(spark, dst, schema.PURCHASE_SCHEMA)) == rows_of_spark(df)
    again = f"{root}/again"
    tables.compact(spark, dst, again)
    assert rows_of_spark(tables.read_table(spark, again, schema.PURCHASE_SCHEMA)) == rows_of_spark(df)


def test_compaction_refuses_destination_inside_source(spark):
    root = run_dir(spark, "t_refuse")
    src = f"{root}/src"
    spark.range(3).write.parquet(src)
    for dst in (src, f"{src}/inner", src + "/"):
        with pytest.raises(ValueError):
            tables.compact(spark, src, dst)
    assert spark.read.parquet(src).count() == 3


def test_compact_store_reports_failure_and_continues(spark, sf_small):
    from strata.sources import landing

    store = layers.new_store(spark, "t_store")
    landed = landing.purchases(spark, sf_small)
    layers.land_bronze(spark, landed, store)
    report = layers.compact_store(spark, store, {"missing": f"{store.root}/missing"}).collect()
    by = {r.table_name: r for r in report}
    assert by["bronze"].status == "ok" and by["bronze"].rows == landed.count()
    assert by["bronze"].files_after <= by["bronze"].files_before
    assert by["missing"].status == "failed" and by["missing"].error
    assert by["silver"].status == "failed"
    assert list(by)[-1] == "missing"


def test_reading_some_values_prunes_partitions(spark):
    df = spark.createDataFrame(_rows(), schema.PURCHASE_SCHEMA)
    path = run_dir(spark, "t_prune") + "/bronze"
    tables.write_table(df, path, ["education"])
    picked = tables.read_where(spark, path, schema.PURCHASE_SCHEMA, "education", ["phd", "L" * 3000, "line\nbreak"])
    assert rows_of_spark(picked) == rows_of_spark(df.where(F.col("education").isin("phd", "L" * 3000, "line\nbreak")))
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(education_part" in plan or "PartitionFilters: [education_part" in plan


def test_null_partition_is_split_like_any_other(spark):
    rows = [(i, 1, 30, 1000.0, None if i % 2 else "phd", 5.0, dt.date(2021, 1, 1), "food", 1, dt.datetime(2021, 1, 2))
            for i in range(400)]
    df = spark.createDataFrame(rows, schema.PURCHASE_SCHEMA).repartition(8)
    root = run_dir(spark, "t_null_split")
    df.withColumn("education_part", tables.storage_key("education")).write.partitionBy("education_part").parquet(
        f"{root}/src"
    )
    # Small test data: keep adaptive execution from merging the slots back into one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tables.compact(spark, f"{root}/src", f"{root}/dst", target_rows_per_file=50)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    before = {r[0]: r["files"] for r in tables.file_counts(spark, f"{root}/src").collect()}
    after = {r[0]: r["files"] for r in tables.file_counts(spark, f"{root}/dst").collect()}
    assert 1 < after[None] <= before[None] and 1 < after["phd"] <= before["phd"]
    assert rows_of_spark(tables.read_table(spark, f"{root}/dst", schema.PURCHASE_SCHEMA)) == rows_of_spark(df)


def test_a_landed_table_without_a_declared_column_is_refused(spark, odd_dir):
    folder = run_dir(spark, "t_landed")
    landing.purchases(spark, odd_dir).withColumnRenamed("income", "earnings").write.parquet(f"{folder}/customer_purchases.parquet")
    with pytest.raises(ValueError, match="income"):
        landing.purchases(spark, folder)
