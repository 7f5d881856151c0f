"""What stays when a write fails, a setting is missing, a check fails or lines are damaged."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from strata import schema
from strata.functions.parsing import BINDERS
from strata.operators import quality
from strata.plans import layers
from strata.session import run_dir
from strata.sources import landing, tables


def _failing(df):
    """The same rows, but the last write stage breaks off."""
    first = df.columns[0]
    return df.withColumn(first, F.when(F.rand() < 2, F.raise_error(F.lit("disk gone"))).otherwise(F.col(first)))


def test_a_failed_write_leaves_the_old_table(spark, sf_small):
    rows = landing.purchases(spark, sf_small)
    path = run_dir(spark, "failed-write") + "/table"
    for write in (lambda df: tables.write_table(df, path, ["education"]), lambda df: tables.write_schema_checked(spark, df, path + "-plain")):
        write(rows)
        with pytest.raises(Exception, match="disk gone"):
            write(_failing(rows))
    for place in (path, path + "-plain"):
        assert tables.read_table(spark, place, schema.PURCHASE_SCHEMA).exceptAll(rows).isEmpty()
        assert tables.read_table(spark, place).count() == rows.count()
    tables.write_table(rows.limit(5), path, ["education"])
    assert tables.read_table(spark, path).count() == 5


def test_dirty_labels_add_no_directories(spark):
    for n in (200, 2_000):
        labels = spark.range(n).select(F.when(F.col("id") % 2 == 0, F.concat(F.lit("label "), "id")).otherwise("phd").alias("education"))
        path = run_dir(spark, "dirty-labels") + "/table"
        tables.write_table(labels, path, ["education"])
        assert tables.load(spark, path).select("education_part").distinct().count() == 1 + tables.OTHER_PARTS
        assert tables.read_table(spark, path).exceptAll(labels).isEmpty()


def test_a_session_without_a_shared_folder_is_told_so(tmp_path):
    code = (
        "from pyspark.sql import SparkSession\nfrom strata.session import run_dir\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "try:\n    run_dir(spark, 'x')\nexcept ValueError as error:\n    print('told:', error)\n"
    )
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120, env=os.environ | {"SPARK_CONF_DIR": str(tmp_path)})
    assert "told:" in done.stdout and "spark.checkpoint.dir" in done.stdout


@pytest.mark.parametrize("kind, text", [("int", "42"), ("double", "1.5"), ("date", "2021-03-04")])
def test_line_breaks_do_not_bind(spark, kind, text):
    forms = [text, f" {text}\t", f"{text}\n", f"{text}\r\n", f"{text} \n", f"\n{text}"]
    got = spark.createDataFrame([(i, x) for i, x in enumerate(forms)], "i int, t string").select("i", BINDERS[kind]("t").isNotNull().alias("binds"))
    assert [r.binds for r in got.orderBy("i").collect()] == [True, True, False, False, False, False]


def test_a_failed_check_fails_the_job_after_the_report(spark, sf_small, monkeypatch):
    report = layers.bronze_checks(landing.purchases(spark, sf_small))
    monkeypatch.setattr(layers, "quality_suite", lambda spark, source_dir: report)
    with pytest.raises(quality.QualityFailure):
        layers.require_quality(spark, sf_small)
