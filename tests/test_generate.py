"""The seeded generator: ranges, determinism across partitionings."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata import schema
from strata.sources.generate import generate_purchases
from tests.compare import rows_of_spark


def test_ranges_and_types(spark):
    df = generate_purchases(spark, 20_000, seed=7)
    assert [f.dataType.simpleString() for f in df.schema.fields] == list(schema.BUSINESS_TYPES.values())
    s = df.agg(
        F.min("age"), F.max("age"), F.min("income"), F.max("income"), F.min("purchase_amount"),
        F.max("purchase_amount"), F.min("purchase_date"), F.max("purchase_date"),
        F.count_distinct("education"), F.count_distinct("product_category"),
    ).first()
    assert 18 <= s[0] and s[1] <= 80 and 20000 <= s[2] and s[3] <= 200000 and 0 <= s[4] and s[5] <= 1000
    assert str(s[6]) >= "2020-01-01" and str(s[7]) <= "2024-12-31"
    assert s[8] == 4 and s[9] == 5
    assert df.where(F.round("income", 2) != F.col("income")).count() == 0


def test_same_rows_on_any_partitioning(spark):
    a = generate_purchases(spark, 5_000, seed=3, partitions=1)
    b = generate_purchases(spark, 5_000, seed=3, partitions=13)
    assert rows_of_spark(a) == rows_of_spark(b)
    c = generate_purchases(spark, 5_000, seed=4, partitions=13)
    assert rows_of_spark(a) != rows_of_spark(c)
