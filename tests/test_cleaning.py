"""Cleaning, banding and de-duplication on hand-made edge rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata import schema
from strata.operators import cleaning
from strata.operators.silver import clean_purchases
from tests.compare import rows_of_spark

NAN = float("nan")


def _row(pid, age, income, education, amount, day, category, batch=1, at="2024-01-01 00:00:00"):
    return (
        pid, 7, age, income, education, amount,
        dt.date.fromisoformat(day) if day else None, category, batch, dt.datetime.fromisoformat(at),
    )


EDGE_ROWS = [
    _row(1, 18, 0.01, "phd", 0.00, "2020-01-01", "food"),
    _row(1, 18, 0.01, "phd", 0.00, "2020-01-01", "food"),
    _row(2, 24, 29999.99, "master", 10.00, "2020-02-29", "books"),
    _row(3, 25, 30000.00, "master", 20.00, "2021-12-31", "books"),
    _row(4, 34, 69999.99, "bachelor", 30.00, "2022-01-01", "other"),
    _row(5, 35, 70000.00, "bachelor", 40.00, "2022-01-31", "other"),
    _row(6, 49, 149999.99, "high_school", 50.00, "2023-06-15", "clothing"),
    _row(7, 50, 150000.00, "high_school", 60.00, "2023-06-15", "clothing"),
    _row(8, 64, 50000.00, None, 70.00, None, None),
    _row(9, 65, NAN, "phd", 80.00, "2024-12-31", "electronics"),
    _row(10, 100, 50000.00, "phd", 90.00, "2024-12-31", "electronics"),
    _row(11, 17, 50000.00, "phd", 1.00, "2022-05-05", "food"),
    _row(12, 101, 50000.00, "phd", 1.00, "2022-05-05", "food"),
    _row(13, 40, 0.00, "phd", 1.00, "2022-05-05", "food"),
    _row(14, 41, 50000.00, "phd", -0.01, "2022-05-05", "food"),
    _row(15, None, 50000.00, "phd", 1.00, "2022-05-05", "food"),
    _row(16, 42, None, "phd", 1.00, "2022-05-05", "food"),
    _row(17, 43, 50000.00, "phd", None, "2022-05-05", "food"),
]

EXPECTED_BANDS = {
    1: ("18-24", "low"), 2: ("18-24", "low"), 3: ("25-34", "medium"), 4: ("25-34", "medium"),
    5: ("35-49", "high"), 6: ("35-49", "high"), 7: ("50-64", "luxury"), 8: ("50-64", "medium"),
    9: ("65+", "luxury"), 10: ("65+", "medium"),
}


def edge_frame(spark):
    return spark.createDataFrame(EDGE_ROWS, schema.PURCHASE_SCHEMA)


def test_edge_rows_clean_to_ten(spark):
    out = clean_purchases(edge_frame(spark)).collect()
    assert len(out) == 10
    assert round(sum(r.purchase_amount for r in out), 2) == 450.00
    assert {r.purchase_id: (r.age_group, r.income_category) for r in out} == EXPECTED_BANDS
    by_id = {r.purchase_id: r for r in out}
    assert by_id[8].purchase_year is None and by_id[8].purchase_month is None
    assert (by_id[2].purchase_year, by_id[2].purchase_month) == (2020, 2)


def test_quarantine_and_valid_partition_the_rows(spark):
    df = edge_frame(spark)
    valid = cleaning.keep_valid(df).count()
    rejected = cleaning.quarantine_invalid(df).collect()
    assert valid + len(rejected) == df.count()
    rules = {r.purchase_id: r.failed_rules for r in rejected}
    assert rules[11] == ["age_range"] and rules[13] == ["income_positive"]
    assert rules[14] == ["amount_non_negative"] and rules[15] == ["age_range"]


def test_earliest_copy_of_a_record_is_kept(spark):
    rows = [
        _row(1, 30, 1.0, "phd", 5.0, "2021-01-01", "food", batch=2, at="2021-03-01 00:00:00"),
        _row(1, 30, 1.0, "phd", 5.0, "2021-01-01", "food", batch=1, at="2021-02-01 00:00:00"),
        _row(1, 30, 1.0, "phd", 6.0, "2021-01-01", "food", batch=3, at="2021-04-01 00:00:00"),
        _row(2, 30, NAN, "phd", 5.0, "2021-01-01", "food", batch=1, at="2021-02-01 00:00:00"),
        _row(2, 30, NAN, "phd", 5.0, "2021-01-01", "food", batch=4, at="2021-01-05 00:00:00"),
        _row(3, 30, -0.0 + 10, "phd", 0.0, "2021-01-01", "food", batch=1, at="2021-02-01 00:00:00"),
        _row(3, 30, 10.0, "phd", -0.0, "2021-01-01", "food", batch=5, at="2021-02-02 00:00:00"),
    ]
    out = clean_purchases(spark.createDataFrame(rows, schema.PURCHASE_SCHEMA)).collect()
    got = sorted((r.purchase_id, r.purchase_amount, r.batch_id) for r in out)
    assert got == [(1, 5.0, 1), (1, 6.0, 3), (2, 5.0, 4), (3, 0.0, 1)]


def test_cleaning_is_idempotent_and_empty_safe(spark):
    df = edge_frame(spark)
    once = clean_purchases(df)
    twice = clean_purchases(once.select(*schema.PURCHASE_COLUMNS))
    assert rows_of_spark(once) == rows_of_spark(twice)
    assert clean_purchases(df.limit(0)).count() == 0
    assert cleaning.deduplicate(cleaning.deduplicate(df)).count() == cleaning.deduplicate(df).count() == 17


def test_drop_missing_keeps_nan(spark):
    out = cleaning.drop_missing(edge_frame(spark), ["age", "income", "purchase_amount"])
    assert out.where(F.isnan("income")).count() == 1
    assert out.count() == 15


def test_latest_version_picks_greatest_delivery(spark):
    rows = [
        _row(1, 30, 1.0, "phd", 5.0, "2021-01-01", "food", batch=1, at="2021-02-01 00:00:00"),
        _row(1, 30, 1.0, "phd", 7.0, "2021-01-01", "food", batch=2, at="2021-03-01 00:00:00"),
        _row(1, 30, 1.0, "phd", 7.0, "2021-01-01", "food", batch=2, at="2021-03-01 00:00:00"),
        _row(2, 5, 1.0, "phd", 5.0, "2021-01-01", "food", batch=1, at="2021-02-01 00:00:00"),
    ]
    out = cleaning.latest_version(spark.createDataFrame(rows, schema.PURCHASE_SCHEMA), "purchase_id", "ingested_at")
    assert sorted((r.purchase_id, r.purchase_amount, r.batch_id) for r in out.collect()) == [(1, 7.0, 2), (2, 5.0, 1)]
