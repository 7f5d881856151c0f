"""Customer profile change log: current state, validity-interval history and as-of lookup.

The winning change for a key is the greatest of a struct whose fields are the
precedence rules in order (time, operation, source, age, income, education).
Spark orders structs field by field with NULL lowest and strings by bytes, so a
single ``max`` aggregate picks the winner. It is associative and commutative:
the result does not depend on row order, copies or how often the log is applied,
and mappers pre-aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import schema
from strata.functions.timing import MICROS_PER_DAY, ts_micros

_ATTRS = ["age", "income", "education"]


def op_rank(op: Column | str = "op") -> Column:
    c = F.col(op) if isinstance(op, str) else op
    expr = None
    for name, rank in schema.OP_PRECEDENCE.items():
        expr = F.when(c == name, F.lit(rank)) if expr is None else expr.when(c == name, F.lit(rank))
    return expr


def _precedence(with_time: bool) -> Column:
    fields = [F.col("changed_at")] if with_time else []
    fields += [op_rank().alias("op_rank"), F.col("source"), *[F.col(a) for a in _ATTRS], F.col("op")]
    return F.struct(*fields)


def winning_changes(changes: DataFrame) -> DataFrame:
    """The winning change per customer, deletes included (the merge state of the customer table)."""
    won = changes.groupBy("customer_id").agg(F.max(_precedence(True)).alias("_w"))
    return won.select(
        "customer_id",
        F.col("_w.changed_at").alias("changed_at"),
        F.col("_w.op").alias("op"),
        F.col("_w.op_rank").alias("op_rank"),
        F.col("_w.source").alias("source"),
        *[F.col(f"_w.{a}").alias(a) for a in _ATTRS],
    )


def merge_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge new changes into a stored winner state; an older change never overwrites a newer one."""
    cols = ["customer_id", "op", "changed_at", *_ATTRS, "source"]
    return winning_changes(state.select(*cols).unionByName(changes.select(*cols)))


def visible_profiles(state: DataFrame) -> DataFrame:
    """Customers whose winning change is not a delete, with that change's values."""
    return state.where(F.col("op") != "delete").select("customer_id", *_ATTRS, "changed_at")


def current_profiles(changes: DataFrame) -> DataFrame:
    return visible_profiles(winning_changes(changes))


def _utc_day(ts_col: str) -> Column:
    """Calendar day (UTC) of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(ts_micros(ts_col) / F.lit(MICROS_PER_DAY)).cast("int"))


def profile_history(changes: DataFrame) -> DataFrame:
    """One row per customer and distinct change time, with ``[valid_from, valid_to)`` intervals.

    Winners per (customer, time) come from a pre-aggregated ``max``. The next change
    time is found in two steps that never put one customer's whole log in one task:
    a ``lead`` within each (customer, UTC day), and for a day's last change the first
    change of the customer's next active day, from a per-customer window over one row
    per active day (bounded by the calendar, not by the number of changes).
    """
    won = changes.groupBy("customer_id", "changed_at").agg(F.max(_precedence(False)).alias("_w"))
    won = won.withColumn("_day", _utc_day("changed_at"))
    same_day = F.lead("changed_at").over(Window.partitionBy("customer_id", "_day").orderBy("changed_at"))
    days = won.groupBy("customer_id", "_day").agg(F.min("changed_at").alias("_first"))
    next_day_first = days.select(
        "customer_id",
        "_day",
        F.lead("_first").over(Window.partitionBy("customer_id").orderBy("_day")).alias("_next_day_first"),
    )
    hist = won.withColumn("_same_day_next", same_day).join(next_day_first, ["customer_id", "_day"], "left")
    hist = hist.select(
        "customer_id",
        F.col("changed_at").alias("valid_from"),
        F.coalesce("_same_day_next", "_next_day_first").alias("valid_to"),
        F.col("_w.op").alias("op"),
        *[F.col(f"_w.{a}").alias(a) for a in _ATTRS],
    )
    return hist.withColumn("is_current", F.col("valid_to").isNull() & (F.col("op") != "delete"))


def profiles_by_day(purchases: DataFrame, history: DataFrame) -> DataFrame:
    """For each customer and purchase day, the profile as it stood at the end of that day.

    Days on which the customer had no profile, or a deleted one, have no row: a shared guest
    account that never had a profile meets nothing in a later join.

    The profile at the end of day D is the last change made before day D+1 began, that
    is the last change whose UTC day is at most D. Both sides are therefore reduced to
    days first: purchases to their distinct (customer, day) probes, changes to the last
    change of each (customer, day), both pre-aggregated on the mappers. A per-customer
    window over those day rows (bounded by the calendar, even for a shared guest
    account or a customer with a huge change log) carries the last change forward to
    each probe day.
    """
    probes = (
        purchases.where(F.col("customer_id").isNotNull() & F.col("purchase_date").isNotNull())
        .select("customer_id", F.col("purchase_date").alias("_day"))
        .distinct()
        .select(
            "customer_id",
            "_day",
            F.lit(1).alias("_kind"),
            F.lit(None).cast("struct<op:string,age:int,income:double,education:string>").alias("_p"),
        )
    )
    day_last = (
        history.withColumn("_day", _utc_day("valid_from"))
        .groupBy("customer_id", "_day")
        .agg(F.max_by(F.struct("op", *_ATTRS), F.col("valid_from")).alias("_p"))
        .select("customer_id", "_day", F.lit(0).alias("_kind"), "_p")
    )
    w = (
        Window.partitionBy("customer_id")
        .orderBy("_day", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    looked_up = (
        probes.unionByName(day_last)
        .withColumn("_asof", F.last("_p", ignorenulls=True).over(w))
        .where((F.col("_kind") == 1) & (F.col("_asof.op") != "delete"))
    )
    return looked_up.select(
        "customer_id",
        F.col("_day").alias("purchase_date"),
        F.col("_asof.age").alias("profile_age"),
        F.col("_asof.income").alias("profile_income"),
        F.col("_asof.education").alias("profile_education"),
    )


def attach_profile(purchases: DataFrame, history: DataFrame) -> DataFrame:
    """Each purchase with the buyer's profile at the end of the purchase day; NULLs when there is none."""
    lookup = profiles_by_day(purchases, history)
    return purchases.select("purchase_id", "ingested_at", "customer_id", "purchase_date").join(
        lookup, ["customer_id", "purchase_date"], "left"
    ).select("purchase_id", "ingested_at", "customer_id", "profile_age", "profile_income", "profile_education")


def fill_from_profile(purchases: DataFrame, history: DataFrame) -> DataFrame:
    """Purchases with NULL ages, incomes and education levels taken from the buyer's profile of that day.

    ``filled_columns`` names the columns that were filled. Only NULLs are replaced.
    """
    filled = [F.when(F.col(a).isNull() & F.col(f"profile_{a}").isNotNull(), F.lit(a)) for a in _ATTRS]
    joined = purchases.join(profiles_by_day(purchases, history), ["customer_id", "purchase_date"], "left")
    marked = joined.withColumn("filled_columns", F.array_compact(F.array(*filled)))
    return marked.withColumns({a: F.coalesce(a, f"profile_{a}") for a in _ATTRS}).select(*purchases.columns, "filled_columns")
