"""Physical plans: no Python UDFs, validity filters in the scan, one shuffle for the duplicate report."""

from __future__ import annotations

import pytest

from strata.operators import reports
from strata.plans import feed, profiles, refine, reporting
from strata.sources import landing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [refine.clean_purchases, reporting.product_analytics, reporting.batch_quality_report, feed.typed_ingest,
     feed.feed_quality_report, profiles.purchases_with_profile, reporting.duplicate_report],
    ids=lambda q: q.__name__,
)
def test_no_python_udf(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_validity_filters_reach_the_scan(spark, sf_small):
    plan = _plan(refine.filter_valid(spark, sf_small))
    pushed = plan[plan.index("PushedFilters"):]
    assert "IsNotNull(income)" in pushed and "GreaterThanOrEqual(age,18)" in pushed


def test_duplicate_report_shuffles_rows_once(spark, sf_small):
    plan = _plan(reporting.duplicate_report(spark, sf_small))
    assert plan.count("Exchange hashpartitioning") == 1


def test_duplicate_report_groups_larger_inputs_in_more_tasks(spark, sf_small):
    landed = landing.purchases(spark, sf_small)
    groups = [_plan(reports.duplicate_report(rows)) for rows in (landed, landed.union(landed).union(landed))]
    assert [f", {n * reports.PARTS_PER_SPLIT})" in plan for n, plan in zip((1, 3), groups)] == [True, True]


def test_summaries_read_only_their_columns(spark, sf_small):
    plan = _plan(reporting.late_arrival_report(spark, sf_small))
    schema_part = plan[plan.index("ReadSchema"):]
    assert "education" not in schema_part and "purchase_date" in schema_part
