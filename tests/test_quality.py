"""Quality checks: one aggregate per table, every check able to fail, never raising."""

from __future__ import annotations

import datetime as dt

import pytest

from strata import schema
from strata.operators import quality
from strata.plans import layers


def test_every_check_can_fail(spark):
    df = spark.createDataFrame(
        [(1, None, 5, 1.0, None, 2.0, dt.date(2019, 1, 1), "x", 1, dt.datetime(2021, 1, 1))],
        schema.PURCHASE_SCHEMA,
    ).drop("product_category")
    report = quality.run_checks(
        df, "bronze", "bronze", min_rows=2, not_empty=True, columns=schema.PURCHASE_COLUMNS,
        types=schema.BUSINESS_TYPES, not_null=schema.BUSINESS_COLUMNS, date_range=("purchase_date", 2020, 2024),
    ).collect()
    failed = {(r.check_name, r.column_name) for r in report if not r.passed}
    assert ("min_rows", None) in failed and ("columns", None) in failed
    assert ("type", "product_category") in failed and ("not_null", "education") in failed
    assert ("not_null", "product_category") in failed and ("date_range", "purchase_date") in failed
    assert ("not_empty", None) not in failed
    obs = {(r.check_name, r.column_name): r.observed for r in report}
    assert obs[("type", "product_category")] == "missing" and obs[("date_range", "purchase_date")] == "2019..2019"


def test_empty_table_reports_instead_of_raising(spark):
    df = spark.createDataFrame([], schema.PURCHASE_SCHEMA)
    report = {(r.check_name, r.column_name): r for r in quality.run_checks(
        df, "silver", "silver", min_rows=1, not_empty=True, date_range=("purchase_date", 2020, 2024)
    ).collect()}
    assert report[("min_rows", None)].observed == "0" and not report[("min_rows", None)].passed
    assert report[("date_range", "purchase_date")].observed == "none"
    assert not report[("date_range", "purchase_date")].passed
    with pytest.raises(quality.QualityFailure):
        quality.require(quality.run_checks(df, "silver", "silver", not_empty=True))


def test_check_queries_have_the_documented_rows(spark, sf_mid):
    assert layers.check_types(spark, sf_mid).count() == 12
    assert layers.check_not_null(spark, sf_mid).count() == 20
    rows = {r.table_name: r for r in layers.check_min_rows(spark, sf_mid).collect()}
    assert rows["bronze"].observed == "34000" and not rows["bronze"].passed
    cols = {r.table_name: r.passed for r in layers.check_columns(spark, sf_mid).collect()}
    assert cols == {"bronze": True, "age_statistics": True, "education_statistics": True}
    (dr,) = layers.check_date_range(spark, sf_mid).collect()
    assert dr.observed == "1900..2099" and not dr.passed


def test_one_scan_per_table(spark, sf_mid):
    from strata.sources import landing

    report = layers.bronze_checks(landing.purchases(spark, sf_mid))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 or plan.count("Scan parquet") == 1
