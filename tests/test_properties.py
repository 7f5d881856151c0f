"""Properties of the cleaning and summary operators on generated rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata import schema
from strata.operators import cleaning, summaries
from strata.operators.silver import clean_purchases
from tests.compare import rows_of_spark

LABELS = st.sampled_from(["phd", "PhD", " phd", "master", "", None, "électronique", "food\n"])
NUMBERS = st.one_of(st.none(), st.sampled_from([0.0, -0.0, -1.0, 0.01, 29999.99, 30000.0, float("nan"), 1e6]))
AGES = st.one_of(st.none(), st.sampled_from([-1, 0, 17, 18, 24, 25, 64, 65, 100, 101, 199]))
DAYS = st.one_of(st.none(), st.sampled_from([dt.date(1900, 1, 1), dt.date(2020, 2, 29), dt.date(2099, 12, 31)]))

ROW = st.tuples(
    st.integers(1, 6), st.one_of(st.none(), st.sampled_from([1000, 7, 8])), AGES, NUMBERS, LABELS, NUMBERS, DAYS,
    LABELS, st.integers(0, 3), st.sampled_from([dt.datetime(2021, 1, d) for d in (1, 2, 3)]),
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(ROW, max_size=30))
def test_cleaning_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, schema.PURCHASE_SCHEMA)
    once = clean_purchases(df)
    twice = clean_purchases(once.select(*schema.PURCHASE_COLUMNS))
    assert rows_of_spark(once) == rows_of_spark(twice)


@SETTINGS
@given(st.lists(ROW, max_size=30))
def test_valid_and_quarantined_rows_partition_the_input(spark, rows):
    df = spark.createDataFrame(rows, schema.PURCHASE_SCHEMA)
    kept = rows_of_spark(cleaning.keep_valid(df))
    rejected = rows_of_spark(cleaning.quarantine_invalid(df).drop("failed_rules"))
    assert kept + rejected == rows_of_spark(df)


@SETTINGS
@given(st.lists(ROW, max_size=30))
def test_summary_counts_add_up_to_silver(spark, rows):
    silver = clean_purchases(spark.createDataFrame(rows, schema.PURCHASE_SCHEMA))
    n = silver.count()
    for frame, col in (
        (summaries.product_analytics(silver), "total_purchases"),
        (summaries.customer_analytics(silver), "total_purchases"),
        (summaries.time_analytics(silver), "total_purchases"),
        (summaries.age_statistics(silver), "customer_count"),
        (summaries.education_statistics(silver), "customer_count"),
        (summaries.category_month_revenue(silver), "purchases"),
        (summaries.customer_totals(silver), "purchases"),
    ):
        assert (frame.agg(F.sum(col)).first()[0] or 0) == n
