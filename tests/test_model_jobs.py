"""The rows that the model jobs return, against vectors built in plain Python and the laws of a forest."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import functions as F

from strata import schema
from strata.plans import model


@pytest.fixture(scope="module")
def numbering(spark, sf_small):
    return {(r.column_name, r.value): int(r.label_index) for r in model.index_categories(spark, sf_small).collect()}


@pytest.fixture(scope="module")
def purchases(spark, sf_small):
    rows = model.model_rows(model.clean_purchases(model.landing.purchases(spark, sf_small)))
    return {(r.purchase_id, r.ingested_at): r for r in rows.collect()}


@pytest.fixture(scope="module")
def split(spark, sf_small):
    return {(r.purchase_id, r.ingested_at): r.in_train for r in model.train_test_split(spark, sf_small).collect()}


def blocks(row, numbering) -> list[list[float]]:
    """One 0/1 block per categorical column; the last number, unseen labels and NULL are all zeros."""
    out = []
    for column in schema.CATEGORICAL_FEATURES:
        last = max(i for (name, _), i in numbering.items() if name == column)
        own = numbering.get((column, row[column])) if row[column] is not None else None
        out.append([float(i == own) for i in range(last)])
    return out


def test_one_hot_rows(spark, sf_small, numbering, purchases):
    got = model.one_hot_encode(spark, sf_small).collect()
    assert len(got) == len(purchases)
    for r in got:
        assert [r[f"{c}_vec"] for c in schema.CATEGORICAL_FEATURES] == blocks(purchases[r.purchase_id, r.ingested_at], numbering)


def test_feature_rows(spark, sf_small, numbering, purchases):
    got = model.assemble_features(spark, sf_small).collect()
    assert len(got) == len(purchases)
    for r in got:
        row = purchases[r.purchase_id, r.ingested_at]
        assert r.features == [*sum(blocks(row, numbering), []), float(row.age), row.income]
        assert r.label == row.purchase_amount


def test_features_of_requests(spark, sf_small, numbering):
    requests = {r.request_id: r for r in model.request_rows(spark, sf_small).collect()}
    got = {r.request_id: r.features for r in model.fit_feature_model(spark, sf_small).collect()}
    assert got.keys() == requests.keys()
    for request_id, row in requests.items():
        if row.age is None or row.income is None or math.isnan(row.income):
            assert got[request_id] is None
        else:
            assert got[request_id] == [*sum(blocks(row, numbering), []), float(row.age), row.income]


def test_long_vectors_are_written_by_more_tasks(spark, sf_small, monkeypatch):
    monkeypatch.setattr(model, "TASK_NUMBERS", 20)
    tasks = model.fit_feature_model(spark, sf_small).rdd.getNumPartitions()
    assert tasks > 2 * spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("job", [model.one_hot_encode, model.assemble_features])
def test_frequent_labels_do_not_gather_whole_vectors_in_a_task(spark, sf_small, purchases, job):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        tasks = job(spark, sf_small).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(limit, before)
    assert sum(r["count"] for r in tasks) == len(purchases)
    assert max(r["count"] for r in tasks) < 2 * len(purchases) / spark.sparkContext.defaultParallelism + 10


def test_model_rows_are_stored_in_even_parts(spark, sf_small, purchases):
    silver = model.clean_purchases(model.landing.purchases(spark, sf_small)).coalesce(1)
    folder = model.run_dir(spark, "t_even")
    _, featured = model.featured_rows(spark, silver, folder)
    assert featured.count() == len(purchases)
    files = spark.read.parquet(f"{folder}/model_rows").groupBy("_metadata.file_path").count().collect()
    assert max(r["count"] for r in files) < 2 * len(purchases) / spark.sparkContext.defaultParallelism + 10


def test_forest_predicts_every_training_row(spark, sf_small, purchases, split):
    got = {(r.purchase_id, r.ingested_at): r for r in model.train_forest(spark, sf_small).collect()}
    assert got.keys() == {key for key, in_train in split.items() if in_train}
    labels = [r.label for r in got.values()]
    assert all(r.label == purchases[key].purchase_amount for key, r in got.items())
    assert all(min(labels) <= r.prediction <= max(labels) for r in got.values())
    error = statistics.fmean((r.label - r.prediction) ** 2 for r in got.values())
    assert error < statistics.pvariance(labels)


def test_scores_of_requests(spark, sf_small, purchases, split):
    features = {r.request_id: r.features for r in model.fit_feature_model(spark, sf_small).collect()}
    got = {r.request_id: r.prediction for r in model.score_batch(spark, sf_small).collect()}
    assert got.keys() == features.keys()
    labels = [purchases[key].purchase_amount for key, in_train in split.items() if in_train]
    by_features = {}
    for request_id, prediction in got.items():
        assert (prediction is None) == (features[request_id] is None)
        if prediction is not None:
            assert min(labels) <= prediction <= max(labels)
            assert by_features.setdefault(tuple(features[request_id]), prediction) == prediction


def test_training_record(spark, sf_small, purchases, split):
    (record,) = model.training_report(spark, sf_small).collect()
    assert (record.experiment, record.num_trees, record.max_depth) == (schema.EXPERIMENT, schema.FOREST_TREES, schema.FOREST_DEPTH)
    assert (record.train_rows, record.test_rows) == (sum(split.values()), len(split) - sum(split.values()))
    test_labels = [purchases[key].purchase_amount for key, in_train in split.items() if not in_train]
    assert 0 < record.rmse < 1.5 * statistics.pstdev(test_labels)
