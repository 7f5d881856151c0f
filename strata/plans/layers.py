"""Layer jobs: land bronze, refine silver, summarise and train gold, compact, check.

A store lives under one root folder: ``<root>/bronze/customer_purchases``,
``<root>/silver/customer_purchases``, ``<root>/gold/<summary>``, and the model
folder ``<root>/gold/models`` with its run records in ``<root>/gold/runs``.
Writers and checks share this layout. Each registered job takes a fresh root
under the session's shared checkpoint folder.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schema
from strata.operators import feed, quality, summaries
from strata.operators.silver import clean_purchases
from strata.session import run_dir, stash
from strata.sources import landing, tables

GOLD_SUMMARIES = {
    "product_analytics": summaries.product_analytics,
    "customer_analytics": summaries.customer_analytics,
    "time_analytics": summaries.time_analytics,
    "age_statistics": summaries.age_statistics,
    "education_statistics": summaries.education_statistics,
}

BRONZE_SPLIT = ["education"]
SILVER_SPLIT = ["income_category", "product_category"]
SILVER_SCHEMA = T.StructType(
    list(schema.PURCHASE_SCHEMA.fields)
    + [
        T.StructField("purchase_year", T.IntegerType()),
        T.StructField("purchase_month", T.IntegerType()),
        T.StructField("income_category", T.StringType()),
        T.StructField("age_group", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Store:
    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/customer_purchases"

    @property
    def unregistered(self) -> str:
        return f"{self.root}/bronze/unregistered_feed"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/silver/quarantined_purchases"

    @property
    def silver_staged(self) -> str:
        return f"{self.root}/silver/customer_purchases_written"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/customer_purchases"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    @property
    def models(self) -> str:
        return f"{self.root}/gold/models"

    @property
    def runs(self) -> str:
        return f"{self.root}/gold/runs"


def new_store(spark: SparkSession, name: str = "store") -> Store:
    return Store(run_dir(spark, name))


# ---- layer steps over a store -------------------------------------------------------------


def land_bronze(spark: SparkSession, landed: DataFrame, store: Store) -> DataFrame:
    """Bind landed rows to the bronze schema and replace the bronze table, split by education."""
    bound = tables.conform(landed, schema.PURCHASE_SCHEMA, required=["purchase_id", "batch_id", "ingested_at"])
    tables.write_table(bound, store.bronze, BRONZE_SPLIT, rebalance=False)
    return tables.read_table(spark, store.bronze, schema.PURCHASE_SCHEMA)


def refine_silver(spark: SparkSession, store: Store) -> DataFrame:
    """Clean bronze into silver, split by income band and category, then compact it."""
    bronze = tables.read_table(spark, store.bronze, schema.PURCHASE_SCHEMA)
    tables.write_table(clean_purchases(bronze), store.silver_staged, SILVER_SPLIT, rebalance=False)
    tables.compact(spark, store.silver_staged, store.silver)
    return tables.read_table(spark, store.silver, SILVER_SCHEMA)


def write_summaries(spark: SparkSession, silver: DataFrame, store: Store) -> list[tuple[str, int]]:
    """Replace the five summaries; return each one's name and number of rows."""
    counts = []
    for name, build in GOLD_SUMMARIES.items():
        tables.write_schema_checked(spark, build(silver), store.gold(name))
        counts.append((name, tables.load(spark, store.gold(name)).count()))
    return counts


def build_gold(spark: SparkSession, store: Store, num_trees: int = schema.FOREST_TREES,
               max_depth: int = schema.FOREST_DEPTH) -> DataFrame:
    """Write the five summaries (schema-checked), then train, record and save the model.

    Summaries are written first, so a training failure leaves them in place. Returns one
    row per summary table with the rows written.
    """
    from strata.plans import model

    silver = tables.read_table(spark, store.silver, SILVER_SCHEMA)
    counts = write_summaries(spark, silver, store)
    trained = model.train_from_silver(spark, silver, store.root + "/gold/training", num_trees, max_depth)
    model.training_run(spark, trained, store.runs, store.models)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# ---- registered jobs -----------------------------------------------------------------------


def bronze_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return land_bronze(spark, landing.purchases(spark, source_dir), new_store(spark, "bronze_job"))


def silver_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = new_store(spark, "silver_job")
    land_bronze(spark, landing.purchases(spark, source_dir), store)
    return refine_silver(spark, store)


def gold_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = new_store(spark, "gold_job")
    land_bronze(spark, landing.purchases(spark, source_dir), store)
    refine_silver(spark, store)
    return build_gold(spark, store)


def refresh(spark: SparkSession, landed: DataFrame, store: Store, errors: list[Exception] | None = None) -> DataFrame:
    """Rebuild bronze, silver and gold in order; stop at the first layer that fails.

    The error is logged, and added to ``errors`` when the caller gives a list.
    """
    results: list[tuple[str, str, int | None]] = []
    steps = [
        ("bronze", lambda: land_bronze(spark, landed, store).count()),
        ("silver", lambda: refine_silver(spark, store).count()),
        ("gold", lambda: build_gold(spark, store).agg(F.sum("row_count")).first()[0]),
    ]
    for layer, step in steps:
        try:
            results.append((layer, "ok", int(step())))
        except Exception as exc:
            logging.getLogger(__name__).exception("refresh of %s stopped at %s", store.root, layer)
            if errors is not None:
                errors.append(exc)
            results.append((layer, "failed", None))
            break
    return spark.createDataFrame(results, "layer string, status string, rows_written bigint")


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh(spark, landing.purchases(spark, source_dir), new_store(spark, "full_refresh"))


def compact_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land bronze, compact it to a new location and return the compacted rows."""
    store = new_store(spark, "compact_table")
    land_bronze(spark, landing.purchases(spark, source_dir), store)
    target = f"{store.root}/bronze/customer_purchases_compacted"
    tables.compact(spark, store.bronze, target)
    return tables.read_table(spark, target, schema.PURCHASE_SCHEMA)


def compact_store(spark: SparkSession, store: Store, extra: dict[str, str] | None = None) -> DataFrame:
    """Compact every table of a store in turn, one report row each; a failure does not stop the rest."""
    targets = {"bronze": store.bronze, "silver": store.silver}
    targets.update({name: store.gold(name) for name in GOLD_SUMMARIES})
    targets.update(extra or {})
    report = []
    for name, path in targets.items():
        try:
            before = tables.total_files(spark, path)
            dst = path.rstrip("/") + "_compacted"
            tables.compact(spark, path, dst)
            rows = tables.load(spark, dst).count()
            report.append((name, "ok", rows, before, tables.total_files(spark, dst), None))
        except Exception as exc:
            report.append((name, "failed", None, None, None, str(exc).strip() or type(exc).__name__))
    return spark.createDataFrame(
        report,
        "table_name string, status string, rows bigint, files_before bigint, files_after bigint, error string",
    )


def compact_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    store = new_store(spark, "compact_tables")
    refresh(spark, landing.purchases(spark, source_dir), store)
    return compact_store(spark, store, {"missing": f"{store.root}/missing"})


def merge_feed(spark: SparkSession, records: DataFrame, registered: DataFrame, store: Store) -> None:
    """Append feed records to bronze whose purchases have not landed; merging the same feed again adds nothing.

    Records whose reference is not registered go to ``<root>/bronze/unregistered_feed``.
    """
    known = stash(feed.register_records(records, registered), "registered-records")
    bronze = tables.read_table(spark, store.bronze, schema.PURCHASE_SCHEMA)
    tables.append_rows(stash(feed.new_purchases(known, bronze), "new-purchases"), store.bronze, BRONZE_SPLIT)
    unknown = known.where(F.col("purchase_id").isNull()).drop("purchase_id", "customer_id")
    tables.write_table(unknown, store.unregistered)


def feed_to_bronze_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land bronze, merge the partner feed into it twice, and return it: the second merge finds nothing new."""
    store = new_store(spark, "feed_merge")
    land_bronze(spark, landing.purchases(spark, source_dir), store)
    records = stash(feed.dedup_by_reference(feed.typed_lines(feed.bind_lines(landing.purchase_feed(spark, source_dir)))), "feed-records")
    for _ in range(2):
        merge_feed(spark, records, landing.partner_purchases(spark, source_dir), store)
    return tables.read_table(spark, store.bronze, schema.PURCHASE_SCHEMA)


# ---- quality ----------------------------------------------------------------------------


def bronze_checks(bronze: DataFrame, min_rows: int = 100_000) -> DataFrame:
    return quality.run_checks(
        bronze, "bronze", "bronze", min_rows=min_rows, columns=schema.PURCHASE_COLUMNS,
        types=schema.BUSINESS_TYPES, not_null=schema.BUSINESS_COLUMNS,
    )


def silver_checks(silver: DataFrame, min_rows: int = 100_000, years: tuple[int, int] = (2020, 2024)) -> DataFrame:
    return quality.run_checks(
        silver, "silver", "silver", min_rows=min_rows, types=schema.BUSINESS_TYPES,
        not_null=schema.SILVER_COLUMNS, date_range=("purchase_date", *years),
    )


def gold_checks(table: DataFrame, name: str) -> DataFrame:
    return quality.run_checks(
        table, "gold", name, not_empty=True, columns=schema.GOLD_STATISTICS_COLUMNS[name]
    )


def check_store(spark: SparkSession, store: Store) -> DataFrame:
    bronze = tables.read_table(spark, store.bronze, schema.PURCHASE_SCHEMA)
    silver = tables.read_table(spark, store.silver, SILVER_SCHEMA)
    report = bronze_checks(bronze).unionByName(silver_checks(silver))
    for name in schema.GOLD_STATISTICS_COLUMNS:
        report = report.unionByName(gold_checks(tables.load(spark, store.gold(name)), name))
    return report


def quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh a store, check every layer, write the report table and return it.

    ``quality.require`` on the returned report fails a run that must stop on a failed
    check; the report itself is always written first.
    """
    store = new_store(spark, "quality_suite")
    refresh(spark, landing.purchases(spark, source_dir), store)
    path = f"{store.root}/quality_report"
    check_store(spark, store).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def require_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality run for a scheduler: the report is stored first, then a failed check fails the job."""
    return quality.require(quality_suite(spark, source_dir))


def publish_silver(spark: SparkSession, silver: DataFrame, store: Store, years: tuple[int, int] = (2020, 2024)) -> DataFrame:
    """Replace the silver table by the rows that pass its checks; return it as stored.

    Rows with a NULL or a date outside ``years`` go to the quarantine table, with the names of their NULL columns and
    ``date_range`` as ``reasons``. The new table is checked before it takes the old one's place. The report is
    stored in any case; a failed check other than the row count raises, and readers keep the old table and its quarantine.
    """
    outside = ~F.year("purchase_date").between(*years)
    reasons = [F.when(F.col(c).isNull(), F.lit(c)) for c in schema.SILVER_COLUMNS] + [F.when(outside, F.lit("date_range"))]
    judged = stash(silver.withColumn("reasons", F.array_compact(F.array(*reasons))), "judged-purchases")

    def check(new: str) -> None:
        report = stash(silver_checks(tables.read_table(spark, new), years=years), "silver-report")
        report.write.mode("append").parquet(f"{store.root}/silver/reports")
        quality.require(report.where("check_name != 'min_rows'"))

    tables.write_table(judged.where(F.size("reasons") == 0).drop("reasons"), store.silver, SILVER_SPLIT, check=check)
    tables.write_table(judged.where(F.size("reasons") > 0), store.quarantine)
    return tables.read_table(spark, store.silver, SILVER_SCHEMA)


def publish_checked_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the cleaned purchases that pass the silver checks."""
    return publish_silver(spark, _silver_rows(spark, source_dir), new_store(spark, "checked_silver"))


def _silver_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_purchases(landing.purchases(spark, source_dir))


_SHORT = ["table_name", "check_name", "observed", "expected", "passed"]
_WITH_COLUMN = ["table_name", "column_name", "check_name", "observed", "expected", "passed"]


def check_min_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    bronze = landing.purchases(spark, source_dir)
    a = quality.run_checks(bronze, "bronze", "bronze", min_rows=100_000)
    b = quality.run_checks(_silver_rows(spark, source_dir), "silver", "silver", min_rows=100_000)
    return a.unionByName(b).select(*_SHORT)


def check_not_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = _silver_rows(spark, source_dir)
    a = quality.run_checks(summaries.age_statistics(silver), "gold", "age_statistics", not_empty=True)
    b = quality.run_checks(summaries.education_statistics(silver), "gold", "education_statistics", not_empty=True)
    return a.unionByName(b).select(*_SHORT)


def check_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = _silver_rows(spark, source_dir)
    bronze = landing.purchases(spark, source_dir)
    parts = [quality.run_checks(bronze, "bronze", "bronze", columns=schema.PURCHASE_COLUMNS)]
    for name, build in (("age_statistics", summaries.age_statistics), ("education_statistics", summaries.education_statistics)):
        parts.append(quality.run_checks(build(silver), "gold", name, columns=schema.GOLD_STATISTICS_COLUMNS[name]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*_SHORT)


def check_types(spark: SparkSession, source_dir: str) -> DataFrame:
    a = quality.run_checks(landing.purchases(spark, source_dir), "bronze", "bronze", types=schema.BUSINESS_TYPES)
    b = quality.run_checks(_silver_rows(spark, source_dir), "silver", "silver", types=schema.BUSINESS_TYPES)
    return a.unionByName(b).select(*_WITH_COLUMN)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    a = quality.run_checks(landing.purchases(spark, source_dir), "bronze", "bronze", not_null=schema.BUSINESS_COLUMNS)
    b = quality.run_checks(_silver_rows(spark, source_dir), "silver", "silver", not_null=schema.SILVER_COLUMNS)
    return a.unionByName(b).select(*_WITH_COLUMN)


def check_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = _silver_rows(spark, source_dir)
    return quality.run_checks(silver, "silver", "silver", date_range=("purchase_date", 2020, 2024)).select(*_WITH_COLUMN)
