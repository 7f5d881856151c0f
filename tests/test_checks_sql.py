"""Check queries, layer row counts and the split against their reference SQL."""

from __future__ import annotations

import pytest

from strata.plans import layers, model
from strata.plans import reference_sql as sql
from tests.compare import assert_same, duck

CASES = [
    (layers.check_min_rows, sql.CHECK_MIN_ROWS),
    (layers.check_not_empty, sql.CHECK_NOT_EMPTY),
    (layers.check_columns, sql.CHECK_COLUMNS),
    (layers.check_types, sql.CHECK_TYPES),
    (layers.check_not_null, sql.CHECK_NOT_NULL),
    (layers.check_date_range, sql.CHECK_DATE_RANGE),
    (model.train_test_split, sql.TRAIN_TEST_SPLIT),
    (model.index_categories, sql.INDEX_CATEGORIES),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, query, reference):
    source_dir = request.getfixturevalue(folder)
    assert_same(query(spark, source_dir), duck(source_dir), reference)


@pytest.mark.slow
def test_full_refresh_and_gold_counts(spark, sf_small):
    con = duck(sf_small)
    assert_same(layers.full_refresh(spark, sf_small), con, sql.FULL_REFRESH)
    assert_same(layers.gold_job(spark, sf_small), con, sql.GOLD_JOB)


@pytest.mark.slow
def test_quality_suite(spark, sf_small):
    report = layers.quality_suite(spark, sf_small)
    assert report.count() == 40
    assert_same(report, duck(sf_small), sql.QUALITY_SUITE)
