"""Reproducible synthetic purchases, generated on the cluster.

Every value is a draw keyed by ``'<seed>:<column>:<row id>'`` through the
portable hash, so the same seed gives the same rows whatever the number of
partitions, and any row can be regenerated alone. Rows come from
``spark.range``, so generation is spread over all tasks with no driver loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schema
from strata.functions.hashing import portable_hash


def _draw(seed: int, column: str) -> Column:
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(column), F.col("id").cast("string"))
    return portable_hash(key)


def draw_integer(seed: int, column: str, lo: int, hi: int) -> Column:
    """Uniform integer in ``[lo, hi]``, both ends included."""
    return (F.lit(lo) + _draw(seed, column) % F.lit(hi - lo + 1)).cast("int")


def draw_amount(seed: int, column: str, lo: float, hi: float) -> Column:
    """Uniform amount in ``[lo, hi]`` rounded to cents."""
    lo_c, hi_c = int(round(lo * 100)), int(round(hi * 100))
    cents = F.lit(lo_c) + _draw(seed, column) % F.lit(hi_c - lo_c + 1)
    return (cents.cast("decimal(18,0)") / F.lit(100)).cast("double")


def draw_category(seed: int, column: str, values: Sequence[str]) -> Column:
    """Uniform pick among ``values``."""
    index = (F.lit(1) + _draw(seed, column) % F.lit(len(values))).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def draw_date(seed: int, column: str, start: str, end: str) -> Column:
    """Uniform day from ``start`` to ``end``, both included."""
    span = F.datediff(F.lit(end).cast("date"), F.lit(start).cast("date"))
    offset = (_draw(seed, column) % (span + F.lit(1))).cast("int")
    return F.date_add(F.lit(start).cast("date"), offset)


def generate_purchases(spark: SparkSession, n: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` purchases of six independent uniform columns, as the raw layer's sample data.

    Ages 18-80, incomes 20,000-200,000 and amounts 0-1,000 in cents, four education
    levels, five product categories, days from 2020-01-01 to 2024-12-31.
    """
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    return ids.select(
        draw_integer(seed, "age", 18, 80).alias("age"),
        draw_amount(seed, "income", 20000, 200000).alias("income"),
        draw_category(seed, "education", schema.EDUCATION_LEVELS).alias("education"),
        draw_amount(seed, "purchase_amount", 0, 1000).alias("purchase_amount"),
        draw_date(seed, "purchase_date", "2020-01-01", "2024-12-31").alias("purchase_date"),
        draw_category(seed, "product_category", schema.PRODUCT_CATEGORIES).alias("product_category"),
    )
