"""Publishing checked silver, merging the partner feed, and choosing a forest."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators import feed, quality
from strata.operators.silver import clean_purchases
from strata.plans import layers, model
from strata.sources import landing, tables
from tests.compare import rows_of_spark


def test_a_failed_check_keeps_the_published_table(spark, odd_dir):
    store = layers.new_store(spark, "t_publish")
    silver = clean_purchases(landing.purchases(spark, odd_dir))
    published = rows_of_spark(layers.publish_silver(spark, silver, store))
    quarantined = tables.read_table(spark, store.quarantine)
    assert quarantined.where(F.size("reasons") == 0).count() == 0
    assert sum(published.values()) + quarantined.count() == silver.count()
    with pytest.raises(quality.QualityFailure):
        layers.publish_silver(spark, silver.withColumn("age", F.col("age").cast("long")), store)
    assert rows_of_spark(tables.read_table(spark, store.silver, layers.SILVER_SCHEMA)) == published


def test_unregistered_feed_records_are_set_aside(spark, odd_dir):
    store = layers.new_store(spark, "t_feed")
    layers.land_bronze(spark, landing.purchases(spark, odd_dir), store)
    records = feed.dedup_by_reference(feed.typed_lines(feed.bind_lines(landing.purchase_feed(spark, odd_dir))))
    registered = landing.partner_purchases(spark, odd_dir)
    counts = []
    for _ in range(2):
        layers.merge_feed(spark, records, registered, store)
        counts.append(tables.read_table(spark, store.bronze).count())
    assert counts[0] == counts[1] > landing.purchases(spark, odd_dir).count()
    aside = tables.read_table(spark, store.unregistered)
    assert aside.count() == records.join(registered, "external_ref", "left_anti").count() > 0


def test_tuning_chooses_the_least_validation_error(spark, sf_small):
    rows = model.tune_forest(spark, sf_small, trees=(2, 4), depths=(2, 3)).collect()
    assert {(r.num_trees, r.max_depth) for r in rows} == {(2, 2), (2, 3), (4, 2), (4, 3)}
    best = min(rows, key=lambda r: (r.validation_rmse, r.num_trees, r.max_depth))
    assert [r for r in rows if r.chosen] == [best] and best.test_rmse > 0
    assert all(r.test_rmse is None for r in rows if not r.chosen)
