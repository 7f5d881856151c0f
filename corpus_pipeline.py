"""From raw documents to packed training rows.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which is stored as Parquet and
read again as the next stage's documents. All but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import decontaminate, mixing, neardup, packing, quality
from strata.session import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs, quality.train(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return neardup.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of words."""
    return mixing.repeat_documents(docs, quality.train(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))


def pack_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode the documents and pack them into rows of equal length."""
    return packing.packed_rows(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token output", pack_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed rows."""
    rows = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, rows, source_dir).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
