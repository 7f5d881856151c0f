"""Laws the jobs promise: idempotence, order independence, re-runs."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata import schema
from strata.functions.labels import canonical_text, normalize_label
from strata.operators import cleaning, feed, profiles
from strata.plans import layers
from strata.sources import landing, tables
from tests.compare import rows_of_spark


def test_feed_merge_of_its_own_output_changes_only_copies(spark, odd_dir):
    typed = feed.typed_lines(feed.bind_lines(landing.purchase_feed(spark, odd_dir)))
    once = feed.dedup_by_reference(typed)
    again = feed.dedup_by_reference(once.drop("copies"))
    assert rows_of_spark(once.drop("copies")) == rows_of_spark(again.drop("copies"))
    assert again.where(F.col("copies") != 1).count() == 0


def test_profile_state_ignores_order_and_repeats(spark, odd_dir):
    changes = landing.profile_updates(spark, odd_dir)
    base = rows_of_spark(profiles.current_profiles(changes))
    shuffled = changes.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=5))
    assert rows_of_spark(profiles.current_profiles(shuffled)) == base
    assert rows_of_spark(profiles.current_profiles(changes.unionByName(changes))) == base
    first, second = changes.randomSplit([0.5, 0.5], seed=11)
    state = profiles.merge_changes(profiles.winning_changes(second), first)
    assert rows_of_spark(profiles.visible_profiles(state)) == base


def test_history_intervals_follow_each_other(spark, odd_dir):
    from pyspark.sql import Window

    hist = profiles.profile_history(landing.profile_updates(spark, odd_dir))
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    gaps = hist.withColumn("_next", F.lead("valid_from").over(w)).where(
        ~F.col("valid_to").eqNullSafe(F.col("_next"))
    )
    assert gaps.count() == 0
    current = hist.groupBy("customer_id").agg(F.sum(F.col("is_current").cast("int")).alias("n"))
    assert current.where(F.col("n") > 1).count() == 0


def test_bronze_twice_gives_the_same_table(spark, sf_small):
    landed = landing.purchases(spark, sf_small)
    store = layers.new_store(spark, "t_bronze_twice")
    first = rows_of_spark(layers.land_bronze(spark, landed, store))
    second = rows_of_spark(layers.land_bronze(spark, landed, store))
    assert first == second == rows_of_spark(landed)
    assert tables.read_table(spark, store.bronze, schema.PURCHASE_SCHEMA).columns == schema.PURCHASE_COLUMNS


def test_label_normalisation_is_idempotent_and_case_blind(spark, odd_dir):
    df = landing.purchases(spark, odd_dir).select("education", "product_category")
    once = df.select(normalize_label("education", schema.EDUCATION_LEVELS).alias("e"))
    twice = once.select(normalize_label("e", schema.EDUCATION_LEVELS).alias("e"))
    assert rows_of_spark(once) == rows_of_spark(twice)
    variants = spark.createDataFrame([("  PhD\t",), ("phd",), (" PHD\n",), ("high   School",)], "x string")
    got = [r[0] for r in variants.select(canonical_text("x")).collect()]
    assert got == ["phd", "phd", "phd", "high_school"]


def test_filtering_twice_changes_nothing(spark, odd_dir):
    landed = landing.purchases(spark, odd_dir)
    once = cleaning.keep_valid(landed)
    assert rows_of_spark(cleaning.keep_valid(once)) == rows_of_spark(once)
