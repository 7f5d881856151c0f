"""Layer refreshes stop at the first failure and keep what earlier steps wrote."""

from __future__ import annotations

import datetime as dt

import pytest

from strata import schema
from strata.plans import layers
from strata.sources import tables


def _rows(purchase_id, income):
    return (purchase_id, 7, 30, income, "phd", 5.0, dt.date(2021, 1, 1), "food", 1, dt.datetime(2021, 1, 2))


def test_refresh_stops_at_the_first_failing_layer(spark):
    # A made-up landed row without a purchase id cannot be bound to bronze.
    landed = spark.createDataFrame([_rows(None, 100.0), _rows(2, 100.0)], schema.PURCHASE_SCHEMA)
    store = layers.new_store(spark, "t_refresh_fail")
    report = layers.refresh(spark, landed, store).collect()
    assert [(r.layer, r.status) for r in report] == [("bronze", "failed")]
    assert not tables.table_exists(spark, store.silver)


def test_summaries_stay_when_training_fails(spark):
    # Made-up rows whose incomes are all NaN leave no rows to train on.
    landed = spark.createDataFrame([_rows(i, float("nan")) for i in range(5)], schema.PURCHASE_SCHEMA)
    store = layers.new_store(spark, "t_train_fail")
    layers.land_bronze(spark, landed, store)
    layers.refine_silver(spark, store)
    with pytest.raises(Exception):
        layers.build_gold(spark, store, num_trees=2, max_depth=2)
    for name in layers.GOLD_SUMMARIES:
        assert tables.load(spark, store.gold(name)).count() >= 1
