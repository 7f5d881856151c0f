"""Analyses of cleaned purchases: implausible amounts, customer retention, drift of scoring requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import schema
from strata.functions.labels import normalize_label
from strata.session import stash


def exact_quantiles(df: DataFrame, group: str, value: str, shares: Sequence[float]) -> DataFrame:
    """Per group, for each share, the least value that at least this share of the rows does not exceed.

    Columns: the group and ``q0``, ``q1``, ... in the order of ``shares``. NULL is a group. Equal values are counted
    first, then sorted over all tasks. Row totals per group and slice tell which slice holds a quantile, and only
    those slices are added up value by value, so a group of any size is spread over many tasks.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    ordered = counts.repartitionByRange(group, value).withColumn("_slice", F.spark_partition_id())
    ordered = stash(ordered, "ordered-values")
    slices = ordered.groupBy(group, "_slice").agg(F.sum("_n").alias("_rows"))
    whole = Window.partitionBy(group)
    slices = slices.withColumns(
        {"_upto": F.sum("_rows").over(whole.orderBy("_slice")), "_all": F.sum("_rows").over(whole)}
    )
    wanted = F.explode(F.array(*[F.struct(F.lit(i).alias("which"), F.lit(s).alias("share")) for i, s in enumerate(shares)]))
    sought = slices.withColumn("_q", wanted).withColumn("_rank", F.ceil(F.col("_all") * F.col("_q.share")))
    sought = sought.where((F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_rows") < F.col("_rank")))
    sought = sought.select(
        F.col(group).alias("_g"), F.col("_slice").alias("_s"), "_q.which", "_rank", (F.col("_upto") - F.col("_rows")).alias("_before")
    )
    inside = ordered.join(sought, ordered[group].eqNullSafe(sought["_g"]) & (ordered["_slice"] == sought["_s"]))
    running = F.sum("_n").over(Window.partitionBy(group, "which").orderBy(value))
    reached = inside.withColumn("_reached", F.col("_before") + running).where(F.col("_reached") >= F.col("_rank"))
    return reached.groupBy(group).agg(
        *[F.min(F.when(F.col("which") == i, F.col(value))).alias(f"q{i}") for i in range(len(shares))]
    )


def amount_outliers(silver: DataFrame, spread: float = 3.0) -> DataFrame:
    """Purchases above their category's upper quartile by more than ``spread`` times the quartile distance."""
    rows = silver.where(~F.isnan("purchase_amount")).select(
        "purchase_id",
        "ingested_at",
        normalize_label("product_category", schema.PRODUCT_CATEGORIES).alias("product_category_norm"),
        "purchase_amount",
    )
    rows = stash(rows, "amounts")
    quartiles = exact_quantiles(rows, "product_category_norm", "purchase_amount", [0.25, 0.75])
    limits = quartiles.select(
        F.col("product_category_norm").alias("_category"), (F.col("q1") + spread * (F.col("q1") - F.col("q0"))).alias("upper_limit")
    )
    # One row per known category and one for NULL, so every task can hold the limits.
    joined = rows.join(F.broadcast(limits), rows["product_category_norm"].eqNullSafe(limits["_category"]))
    return joined.where("purchase_amount > upper_limit").drop("_category")


def cohort_retention(silver: DataFrame, first_year: int = 2020, last_year: int = 2024, guest_id: int = schema.GUEST_CUSTOMER_ID) -> DataFrame:
    """Active customers and revenue per month since the first purchase, by month of that purchase.

    Purchases are summed per customer and month first, so a customer has at most one row a month afterwards.
    """
    known = silver.where(F.col("purchase_year").between(first_year, last_year) & (F.col("customer_id") != guest_id))
    monthly = known.groupBy("customer_id", F.trunc("purchase_date", "month").alias("month")).agg(F.sum("purchase_amount").alias("spent"))
    monthly = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cells = monthly.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("spent").alias("revenue")
    )
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cells.select("cohort_month", "months_since", size.alias("cohort_customers"), "active_customers", "revenue")


def value_drift(model_rows: DataFrame, requests: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How often each value of ``columns`` occurs among the model's rows and among the requests.

    Rows are counted per combination of values before they are split by column.
    """

    def counted(df: DataFrame, model: Column, request: Column) -> DataFrame:
        return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).select(*columns, model.alias("_model"), request.alias("_request"))

    none = F.lit(0).cast("long")
    both = stash(counted(model_rows, F.col("_n"), none).unionAll(counted(requests, none, F.col("_n"))), "value-combinations")
    totals = [both.agg(F.coalesce(F.sum(c), none)).scalar() for c in ("_model", "_request")]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    values = both.select(F.inline(pairs), "_model", "_request").groupBy("column_name", "value")
    rows = values.agg(F.sum("_model").alias("model_rows"), F.sum("_request").alias("request_rows"))
    share = lambda count, total: F.when(total > 0, F.col(count) / total)
    return rows.select("*", share("model_rows", totals[0]).alias("model_share"), share("request_rows", totals[1]).alias("request_share"))
