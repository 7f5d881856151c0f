"""Gold summaries and operational reports, computed from the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schema
from strata.functions.bands import age_band, income_band
from strata.operators import analysis, history, reports, summaries
from strata.operators.cleaning import deduplicate_records
from strata.operators.silver import clean_purchases, model_rows
from strata.session import stash
from strata.sources import landing


def _silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_purchases(landing.purchases(spark, source_dir))


def product_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.product_analytics(_silver(spark, source_dir))


def customer_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.customer_analytics(_silver(spark, source_dir))


def time_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.time_analytics(_silver(spark, source_dir))


def age_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.age_statistics(_silver(spark, source_dir))


def education_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.education_statistics(_silver(spark, source_dir))


def normalized_product_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.normalized_product_analytics(_silver(spark, source_dir))


def distinct_customers_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.distinct_customers_by_category(_silver(spark, source_dir))


def approx_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.approx_customers_by_month(_silver(spark, source_dir))


def category_month_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.category_month_revenue(_silver(spark, source_dir))


def customer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.customer_totals(_silver(spark, source_dir))


def revenue_by_source_system(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.revenue_by_source_system(
        _silver(spark, source_dir), landing.landing_batches(spark, source_dir)
    )


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_arrival_report(landing.purchases(spark, source_dir))


def duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.duplicate_report(landing.purchases(spark, source_dir))


def batch_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.batch_quality_report(landing.purchases(spark, source_dir))


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.load_reconciliation(
        landing.purchases(spark, source_dir), landing.landing_batches(spark, source_dir)
    )


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.column_profile(landing.purchases(spark, source_dir))


def refunds_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refund records per purchase month, counted once per record (earliest delivery)."""
    landed = landing.purchases(spark, source_dir)
    records = deduplicate_records(landed, schema.RECORD_COLUMNS, "ingested_at", ["batch_id"])
    return reports.refunds_by_month(records)


def late_arrivals_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_arrivals_by_source(
        landing.purchases(spark, source_dir), landing.landing_batches(spark, source_dir)
    )


def label_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw spellings of the education and product category labels, per canonical value."""
    return reports.label_variants(
        landing.purchases(spark, source_dir),
        {"education": schema.EDUCATION_LEVELS, "product_category": schema.PRODUCT_CATEGORIES},
    )


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    landed = landing.purchases(spark, source_dir)
    return reports.customer_rfm(clean_purchases(landed), landed)


def amount_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned purchases whose amount is implausibly high for their category."""
    return analysis.amount_outliers(_silver(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers keep buying after their first month, and what they spend."""
    return analysis.cohort_retention(_silver(spark, source_dir))


def request_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequencies of categorical values among the model's rows and the scoring requests.

    A request without an income or age has no band, unlike in the model's input.
    """
    known_income = F.col("income").isNotNull() & ~F.isnan("income")
    requests = landing.score_requests(spark, source_dir).withColumns(
        {"income_category": F.when(known_income, income_band("income")), "age_group": F.when(F.col("age").isNotNull(), age_band("age"))}
    )
    return analysis.value_drift(model_rows(_silver(spark, source_dir)), requests, schema.CATEGORICAL_FEATURES)


def revenue_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.revenue_as_known(landing.purchases(spark, source_dir))


def repurchase_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.repurchase_curve(_silver(spark, source_dir))


def customers_in_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store one customer sketch per day, and estimate the customers of the last week, month and year from them."""
    daily = stash(history.customers_by_day(_silver(spark, source_dir)), "customers-by-day")
    return history.customers_in_recent_days(daily)


def identify_unknown_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.identify_unknown_buyers(_silver(spark, source_dir))
