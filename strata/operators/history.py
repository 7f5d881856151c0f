"""What was known when, how soon customers return, and who bought in any span of days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import schema
from strata.functions.labels import normalize_label
from strata.functions.timing import MICROS_PER_DAY, ts_micros
from strata.operators.cleaning import all_pass, purchase_rules

FIRST_DAY, LAST_DAY = "2020-01-01", "2024-12-31"
#: Sketches of 2 ** 12 registers: a few kilobytes each, and about 2% off.
SKETCH_BITS = 12


def _in_years(first_year: int, last_year: int) -> Column:
    return F.year("purchase_date").between(first_year, last_year)


# ---- revenue on two time axes -------------------------------------------------------------


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def _first_day(month_number: Column) -> Column:
    return F.make_date(F.floor(month_number / 12).cast("int"), (month_number % 12 + 1).cast("int"), F.lit(1))


def revenue_as_known(deliveries: DataFrame, first_year: int = 2020, last_year: int = 2024) -> DataFrame:
    """Revenue per purchase month as it was known at the end of that month and of each later one.

    Of a purchase's deliveries in one month (UTC), only the last can be known when the month ends. It stays known until
    the month of the next delivery. These spans are summed per (purchase month, first month, end), a table whose size
    the calendar bounds, before they are spread over the months they cover; no figure is ever subtracted.
    """
    landed = _month_number(F.date_from_unix_date(F.floor(ts_micros("ingested_at") / F.lit(MICROS_PER_DAY)).cast("int")))
    version = F.struct(all_pass(purchase_rules()).alias("valid"), "purchase_date", "purchase_amount")
    monthly = deliveries.groupBy("purchase_id", landed.alias("known")).agg(F.max_by(version, F.col("ingested_at")).alias("version"))
    newest = monthly.agg(F.max("known")).scalar()
    following = F.lead("known").over(Window.partitionBy("purchase_id").orderBy("known"))
    spans = monthly.select("known", following.alias("next"), "version.*").where(F.col("valid") & _in_years(first_year, last_year))
    month = _month_number(F.col("purchase_date"))
    spans = spans.select(month.alias("month"), F.greatest("known", month).alias("from"), F.coalesce(F.col("next") - 1, newest).alias("to"), "purchase_amount")
    sums = spans.where("from <= to").groupBy("month", "from", "to").agg(F.count(F.lit(1)).alias("purchases"), F.sum("purchase_amount").alias("revenue"))
    known = sums.select("month", F.explode(F.sequence("from", "to")).alias("as_of"), "purchases", "revenue")
    totals = known.groupBy("month", "as_of").agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))
    return totals.select(_first_day(F.col("month")).alias("purchase_month"), _first_day(F.col("as_of")).alias("as_of_month"), "purchases", "revenue")


# ---- time until the next purchase -----------------------------------------------------------


def repurchase_curve(silver: DataFrame, first_year: int = 2020, last_year: int = 2024, guest_id: int = schema.GUEST_CUSTOMER_ID) -> DataFrame:
    """Per year, the estimated chance that a customer has bought again within so many days of a purchase day.

    Purchase days without a return yet count as open until the end of ``last_year`` (Kaplan-Meier estimate). A window
    over a customer holds one row per day, and one over a year a row per length, so the calendar bounds both.
    """
    known = silver.where(_in_years(first_year, last_year) & (F.col("customer_id") != guest_id))
    days = known.select("customer_id", "purchase_date").distinct()
    following = F.lead("purchase_date").over(Window.partitionBy("customer_id").orderBy("purchase_date"))
    length = F.datediff(F.coalesce("next", F.make_date(F.lit(last_year), F.lit(12), F.lit(31))), "purchase_date")
    cases = days.withColumn("next", following).groupBy(F.year("purchase_date").alias("purchase_year"), length.alias("days"))
    counts = cases.agg(F.count(F.lit(1)).alias("cases"), F.count("next").alias("returned"))
    year = Window.partitionBy("purchase_year")
    at_risk = F.sum("cases").over(year.orderBy(F.desc("days")))
    steps = counts.withColumn("at_risk", at_risk).where("returned > 0")
    open_share = F.product(1 - F.col("returned") / F.col("at_risk")).over(year.orderBy("days"))
    return steps.select("purchase_year", "days", "at_risk", "returned", (1 - open_share).alias("returned_share"))


# ---- distinct customers of any span of days ---------------------------------------------------


def customers_by_day(silver: DataFrame) -> DataFrame:
    """One sketch of the customers per purchase day; its size has a fixed limit however many there are."""
    known = silver.where(F.col("customer_id").isNotNull() & F.col("purchase_date").isNotNull())
    return known.groupBy(F.col("purchase_date").alias("day")).agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))


def customers_between(daily: DataFrame, first: str, last: str) -> DataFrame:
    """The estimated number of different customers from one day to another, both included."""
    span = daily.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return span.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).alias("est_customers"))


def _widened(sketches: DataFrame, offsets: list[int]) -> DataFrame:
    """Sketches of longer spans: each one's last day is moved by every offset, and those that meet are united."""
    moved = sketches.select(F.explode(F.array(*map(F.lit, offsets))).alias("by"), "day", "customers")
    return moved.groupBy(F.date_add("day", F.col("by")).alias("day")).agg(F.hll_union_agg("customers").alias("customers"))


def customers_in_recent_days(daily: DataFrame, first: str = FIRST_DAY, last: str = LAST_DAY) -> DataFrame:
    """Estimated customers of the 7, 30 and 365 days up to each day, from the stored daily sketches alone.

    Uniting a sketch twice changes nothing, so longer spans are covered by overlapping shorter ones: a year takes 13
    unions a day and not 365.
    """
    daily = daily.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    week = _widened(daily, list(range(7)))
    month = _widened(week, [0, 7, 14, 21, 23])
    year = _widened(month, [*range(0, 331, 30), 335])
    spans = [rows.select("day", F.lit(days).alias("days"), F.hll_sketch_estimate("customers").alias("n")) for rows, days in ((week, 7), (month, 30), (year, 365))]
    found = spans[0].unionAll(spans[1]).unionAll(spans[2])
    every = daily.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day"))
    every = every.select("day", F.explode(F.array(F.lit(7), F.lit(30), F.lit(365))).alias("days"))
    return every.join(found, ["day", "days"], "left").select(F.col("day").alias("period_end"), "days", F.coalesce("n", F.lit(0)).alias("est_customers"))


# ---- purchases without a customer ---------------------------------------------------------------


def identify_unknown_buyers(silver: DataFrame, guest_id: int = schema.GUEST_CUSTOMER_ID) -> DataFrame:
    """For each purchase without a customer, how many known customers share its age, income and education, and the one if only one does.

    Known customers are reduced to one row per combination before the join.
    """
    traits = ["age", "income", "education_norm"]
    rows = silver.withColumn("education_norm", normalize_label("education", schema.EDUCATION_LEVELS))
    comparable = ~F.isnan("income") & F.col("education_norm").isNotNull()
    known = rows.where((F.col("customer_id") != guest_id) & comparable).select(*traits, "customer_id").distinct()
    buyers = known.groupBy(*traits).agg(F.count(F.lit(1)).alias("n"), F.min("customer_id").alias("one"))
    unknown = rows.where(F.col("customer_id").isNull()).withColumn("income", F.when(comparable, F.col("income")))
    found = unknown.join(buyers, traits, "left")
    return found.select("purchase_id", "ingested_at", F.coalesce("n", F.lit(0)).alias("candidates"), F.when(F.col("n") == 1, F.col("one")).alias("likely_customer_id"))
