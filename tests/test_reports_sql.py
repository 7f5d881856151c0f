"""Reports and refinement steps against their reference SQL, on the landed tables and odd rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from strata.operators import history
from strata.plans import refine, reporting
from strata.plans import reference_sql as sql
from tests.compare import assert_same, duck

CASES = [
    (refine.derive_columns, sql.DERIVE_COLUMNS),
    (refine.normalize_labels, sql.NORMALIZE_LABELS),
    (refine.deduplicate, sql.DEDUPLICATE),
    (refine.filter_valid, sql.FILTER_VALID),
    (refine.quarantine_invalid, sql.QUARANTINE_INVALID),
    (refine.drop_missing, sql.DROP_MISSING),
    (refine.filter_nulls, sql.FILTER_NULLS),
    (refine.latest_purchase_version, sql.LATEST_PURCHASE_VERSION),
    (refine.clean_purchases, sql.CLEAN_PURCHASES),
    (reporting.amount_outliers, sql.AMOUNT_OUTLIERS),
    (reporting.cohort_retention, sql.COHORT_RETENTION),
    (reporting.request_drift_report, sql.REQUEST_DRIFT_REPORT),
    (reporting.customer_analytics, sql.CUSTOMER_ANALYTICS),
    (reporting.time_analytics, sql.TIME_ANALYTICS),
    (reporting.age_statistics, sql.AGE_STATISTICS),
    (reporting.education_statistics, sql.EDUCATION_STATISTICS),
    (reporting.normalized_product_analytics, sql.NORMALIZED_PRODUCT_ANALYTICS),
    (reporting.distinct_customers_by_category, sql.DISTINCT_CUSTOMERS_BY_CATEGORY),
    (reporting.category_month_revenue, sql.CATEGORY_MONTH_REVENUE),
    (reporting.customer_totals, sql.CUSTOMER_TOTALS),
    (reporting.revenue_by_source_system, sql.REVENUE_BY_SOURCE_SYSTEM),
    (reporting.late_arrival_report, sql.LATE_ARRIVAL_REPORT),
    (reporting.duplicate_report, sql.DUPLICATE_REPORT),
    (reporting.batch_quality_report, sql.BATCH_QUALITY_REPORT),
    (reporting.load_reconciliation, sql.LOAD_RECONCILIATION),
    (reporting.column_profile, sql.COLUMN_PROFILE),
    (reporting.refunds_by_month, sql.REFUNDS_BY_MONTH),
    (reporting.late_arrivals_by_source, sql.LATE_ARRIVALS_BY_SOURCE),
    (reporting.label_variants, sql.LABEL_VARIANTS),
    (reporting.customer_rfm, sql.CUSTOMER_RFM),
    (reporting.revenue_as_known, sql.REVENUE_AS_KNOWN),
    (reporting.identify_unknown_buyers, sql.IDENTIFY_UNKNOWN_BUYERS),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, query, reference):
    source_dir = request.getfixturevalue(folder)
    assert_same(query(spark, source_dir), duck(source_dir), reference)


def _within(estimate: int, exact: int, rel: float, absolute: int = 0) -> bool:
    return abs(estimate - exact) <= max(rel * exact, absolute)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_product_analytics_sketch_within_bound(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    got = {r[0]: r for r in reporting.product_analytics(spark, source_dir).collect()}
    want = {r[0]: r for r in duck(source_dir).execute(sql.PRODUCT_ANALYTICS_EXACT).fetchall()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g[1] == w[1]
        assert _within(g[4], w[4], 0.10)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_approx_distinct_within_bound(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    got = {(r[0], r[1]): r for r in reporting.approx_distinct(spark, source_dir).collect()}
    want = {(r[0], r[1]): r for r in duck(source_dir).execute(sql.APPROX_DISTINCT_EXACT).fetchall()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g[2] == w[2]
        bound = 5 if w[3] < 100 else 0.15 * w[3]
        assert abs(g[3] - w[3]) <= bound


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_customers_of_any_period_within_bound(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    got = {(r.period_end, r.days): r.est_customers for r in reporting.customers_in_any_period(spark, source_dir).collect()}
    want = {(end, days): n for end, days, n in duck(source_dir).execute(sql.CUSTOMERS_IN_ANY_PERIOD_EXACT).fetchall()}
    assert got.keys() == want.keys() and len(got) == 3 * 1827
    assert all(abs(got[k] - n) <= (5 if n < 100 else 0.15 * n) for k, n in want.items())


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_repurchase_curve_equals_counting_cases(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    bought = defaultdict(set)
    for r in refine.clean_purchases(spark, source_dir).where("year(purchase_date) between 2020 and 2024").collect():
        if r.customer_id not in (None, 1000):
            bought[r.customer_id].add(r.purchase_date)
    cases = defaultdict(list)
    for days in map(sorted, bought.values()):
        for day, following in zip(days, [*days[1:], None]):
            cases[day.year].append((((following or dt.date(2024, 12, 31)) - day).days, following is not None))
    want = {}
    for year, lengths in cases.items():
        still_open = 1.0
        for days in sorted({n for n, came_back in lengths if came_back}):
            at_risk, returned = sum(n >= days for n, _ in lengths), sum(case == (days, True) for case in lengths)
            still_open *= 1 - returned / at_risk
            want[year, days] = (at_risk, returned, pytest.approx(1 - still_open))
    got = {(r.purchase_year, r.days): (r.at_risk, r.returned, r.returned_share) for r in reporting.repurchase_curve(spark, source_dir).collect()}
    assert got == want


def test_any_span_is_answered_from_daily_sketches(spark, odd_dir):
    silver = refine.clean_purchases(spark, odd_dir)
    daily = history.customers_by_day(silver)
    for first, last in [("2021-03-01", "2021-03-01"), ("2020-02-10", "2023-11-05"), ("1990-01-01", "1990-01-02")]:
        exact = silver.where(f"purchase_date between '{first}' and '{last}'").selectExpr("count(distinct customer_id)").first()[0]
        assert abs(history.customers_between(daily, first, last).first()[0] - exact) <= max(5, 0.15 * exact)
