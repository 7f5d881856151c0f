"""Each operator over its whole table, as a job of ``(spark, source_dir)``.

``source_dir`` holds the tables as ``<name>.parquet``: documents, labels, benchmark, pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, langid, linededup, lmscore, mixing, neardup, packing, phrases, quality, urlfilter
from strata.session import stash

URL_RULES = [
    urlfilter.Rule("org", "/", "allow"),
    urlfilter.Rule("example.org", "/es/", "block"),
    urlfilter.Rule("example.org", "/en/1", "block"),
    urlfilter.Rule("com", "/fr/", "allow"),
    urlfilter.Rule("com", "/de/", "block"),
]


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept out of training: a fixed share by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the number of edits."""
    return decontaminate.find_items(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from training."""
    docs = table(spark, source_dir, "documents")
    model = langid.learn(docs.where(~held_out(4, 2)))
    return langid.predict(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urlfilter.judge(table(spark, source_dir, "pages"), URL_RULES)


def text_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-likelihood of every document by the language model and by word frequencies; a tenth is held out."""
    docs = table(spark, source_dir, "documents")
    scores = lmscore.score(docs, docs.where(~held_out(10, 0)))
    return scores.select("doc_id", held_out(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    docs = table(spark, source_dir, "documents")
    sized = stash(mixing.sizes(docs, quality.train(docs, table(spark, source_dir, "labels"))), "document-sizes")
    return mixing.mix(sized).select("doc_id", "size", "source_size", "target", "taken")


def lines_kept(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line counts of every document and a hash of what is left after dropping lines that other documents have."""
    kept = linededup.drop_repeated_lines(table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return neardup.near_duplicate_classes(table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = table(spark, source_dir, "documents")
    return quality.judge(docs, quality.train(docs, table(spark, source_dir, "labels")))


def training_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as token ids, packed into rows of equal length."""
    return packing.packed_rows(table(spark, source_dir, "documents"))


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of every language whose words hold together most."""
    return phrases.mine(table(spark, source_dir, "documents"))
