"""The feed of silver changes: appended run by run, and enough to rebuild silver."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata import schema
from strata.operators.cleaning import latest_version
from strata.session import run_dir
from strata.sources import landing, tables
from strata.streaming import changes, incremental
from tests.compare import rows_of_spark


def test_later_runs_append_only_new_changes(spark, odd_dir):
    landed = landing.purchases(spark, odd_dir)
    feed = run_dir(spark, "t_changes") + "/feed"
    middle = landed.selectExpr("timestamp_micros(cast(percentile(unix_micros(ingested_at), 0.5) AS bigint)) AS t").first().t
    counts = []
    for upto in (middle, None, None):
        changes.publish_changes(spark, landed if upto is None else landed.where(F.col("ingested_at") <= F.lit(upto)), feed)
        counts.append(tables.load(spark, feed).count())
    assert 0 < counts[0] < counts[1] == counts[2]
    assert rows_of_spark(tables.load(spark, feed)) == rows_of_spark(changes.silver_changes(landed))


def test_the_feed_rebuilds_silver(spark, sf_mid):
    landed = landing.purchases(spark, sf_mid)
    columns = ["purchase_id", *changes.VALUE_COLUMNS]
    rebuilt = latest_version(changes.silver_changes(landed), "purchase_id", "changed_at").where("change <> 'delete'")
    silver = incremental.silver_from_state(incremental.merge_state(None, landed))
    assert rows_of_spark(rebuilt.select(*columns)) == rows_of_spark(silver.select(*columns))


def test_only_real_differences_are_changes(spark):
    # Made-up deliveries of one purchase, one a day: (age, income, amount).
    nan = float("nan")
    days = [(None, 1.0, 1.0), (30, nan, 0.0), (30, nan, -0.0), (30, nan, 0.0), (31, nan, 0.0), (31, nan, -5.0), (10, 1.0, 1.0), (31, 1.0, 1.0)]
    rows = [(1, None, age, income, None, amount, None, None, day, dt.datetime(2024, 1, day)) for day, (age, income, amount) in enumerate(days, 1)]
    order = ["purchase_id", "customer_id", "age", "income", "education", "purchase_amount", "purchase_date", "product_category", "batch_id", "ingested_at"]
    kinds = {f.name: f.dataType.simpleString() for f in schema.PURCHASE_SCHEMA.fields}
    landed = spark.createDataFrame(rows * 2, ", ".join(f"{c} {kinds[c]}" for c in order))
    got = changes.silver_changes(landed).orderBy("changed_at").collect()
    assert [(r.changed_at.day, r.change, r.age) for r in got] == [(2, "insert", 30), (5, "update", 31), (6, "delete", None), (8, "insert", 31)]
    assert changes.silver_changes(landed.limit(0)).count() == 0
