"""Row-level cleaning: duplicates, validity rules, missing values and versions.

Every operator is a ``DataFrame -> DataFrame`` function that Catalyst can
optimise freely: validity filters are plain predicates that reach the Parquet
scan, and de-duplication is a hash aggregate with a map-side partial step, so
repeated rows are merged before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import schema


@dataclass(frozen=True)
class Rule:
    """A named row predicate. A NULL outcome counts as a failure."""

    name: str
    predicate: Column

    def passes(self) -> Column:
        return F.coalesce(self.predicate, F.lit(False))


def purchase_rules() -> list[Rule]:
    """The three silver validity rules, in reporting order.

    Spark orders NaN above every number, so a NaN income or amount passes, and a
    NULL makes the predicate NULL, which fails.
    """
    return [
        Rule("age_range", F.col("age").between(schema.AGE_MIN, schema.AGE_MAX)),
        Rule("income_positive", F.col("income") > 0),
        Rule("amount_non_negative", F.col("purchase_amount") >= 0),
    ]


def all_pass(rules: Sequence[Rule]) -> Column:
    cond = F.lit(True)
    for r in rules:
        cond = cond & r.passes()
    return cond


def keep_valid(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Rows passing every rule; copies and unchecked columns are untouched.

    The bare predicates are used: a filter drops NULL outcomes anyway, and in this
    form Spark pushes them into the Parquet scan for row-group skipping.
    """
    rules = purchase_rules() if rules is None else rules
    cond = F.lit(True)
    for r in rules:
        cond = cond & r.predicate
    return df.where(cond)


def quarantine_invalid(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Rows failing at least one rule, with ``failed_rules`` naming each failed rule in order."""
    rules = purchase_rules() if rules is None else rules
    failed = F.filter(
        F.array(*[F.when(~r.passes(), F.lit(r.name)) for r in rules]),
        lambda x: x.isNotNull(),
    )
    return df.where(~all_pass(rules)).withColumn("failed_rules", failed)


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no NULL in ``columns``. NaN is a value, so NaN rows stay."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_nulls(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def deduplicate(df: DataFrame) -> DataFrame:
    """One copy of each distinct row over all columns.

    Spark's grouping normalises floating keys, so NaN equals NaN and -0.0 equals 0.0;
    NULL equals NULL; strings compare byte for byte.
    """
    return df.dropDuplicates()


def deduplicate_records(
    df: DataFrame,
    record_columns: Sequence[str],
    order_column: str,
    carry_columns: Sequence[str],
) -> DataFrame:
    """Keep one copy per record (rows equal on ``record_columns``): the one with the least ``order_column``.

    Written as a grouped ``min`` / ``min_by`` so that it plans as a hash aggregate with a
    partial step on each mapper: copies of a record are merged before the shuffle, and
    no record ever needs a sort of its whole group.
    """
    aggs = [F.min(order_column).alias(order_column)]
    aggs += [F.min_by(c, F.col(order_column)).alias(c) for c in carry_columns]
    out = df.groupBy(*record_columns).agg(*aggs)
    return out.select(*df.columns)


def latest_version(df: DataFrame, key: str, order_column: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_column``.

    Rows tied on (key, order) must be identical, so any of them represents the tie.
    Planned as an aggregate over (max order, row struct picked by max_by) with a map-side
    partial step, so a key with many versions is reduced on each mapper first.
    """
    others = [c for c in df.columns if c not in (key, order_column)]
    picked = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order_column)).alias("_row")
    out = df.groupBy(key).agg(F.max(order_column).alias(order_column), picked)
    return out.select(key, order_column, "_row.*").select(*df.columns)
