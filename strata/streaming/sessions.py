"""Visits of users, kept current while events stream in, however late some of them come.

The stream holds no state in memory: what it knows is on storage. Every micro-batch appends its distinct events to a
log, and finds for each user in it the earliest visit that they can extend or join. From there on, that user's visits
are formed again from the log and written with that instant as a cut; together they replace what earlier batches wrote
from the cut on. So ended visits cost nothing until a late event reaches one of them, and events that come in time
touch recent visits only. A batch that is repeated after a stop replaces its own files.

Two events at most ``GAP`` apart belong to one visit. Events in the same slot of that length always do, so visits are
formed over one row per user and slot, and a very busy user is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.timing import clock_micros, ts_micros
from strata.session import stash
from strata.sources.tables import table_exists
from strata.streaming.jobs import StreamPaths
from strata.streaming.sinks import read_stream, run_until_done

GAP = 30 * 60 * 1_000_000
VISIT = ["user_id", "session_start", "session_end", "events", "purchases"]


def _slot(micros: Column) -> Column:
    return F.floor(micros / GAP)


def visits(events: DataFrame) -> DataFrame:
    """One row per visit, from distinct rows of (user_id, event_id, at, purchase); ``at`` is in epoch microseconds.

    An event that comes again in the same visit counts once.
    """
    slots = events.groupBy("user_id", _slot(F.col("at")).alias("slot")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    before = F.lag("last").over(in_order)
    opened = slots.withColumn("opened", F.when(before.isNull() | (F.col("first") - before > GAP), F.col("first")))
    placed = opened.select("user_id", "slot", F.last("opened", ignorenulls=True).over(in_order).alias("session_start"))
    joined = events.withColumn("slot", _slot(F.col("at"))).join(placed, ["user_id", "slot"])
    once = joined.groupBy("user_id", "session_start", "event_id").agg(F.max("at").alias("last"), F.max("purchase").alias("purchase"))
    return once.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.count(F.lit(1)).alias("events"), F.sum(F.col("purchase").cast("long")).alias("purchases")
    )


def _current(written: DataFrame) -> DataFrame:
    """The visits that no later batch has replaced."""
    found = written.where("cut is null").select(*VISIT, "epoch")
    cuts = written.where("cut is not null").select(F.col("user_id").alias("of"), "cut", F.col("epoch").alias("later"))
    replaced = (F.col("user_id") == F.col("of")) & (F.col("later") > F.col("epoch")) & (F.col("cut") <= F.col("session_start"))
    return found.join(cuts, replaced, "left_anti").select(*VISIT)


def run_event_sessions(spark: SparkSession, source: str, paths: StreamPaths, max_files: int | None = None) -> None:
    """Read the events that have arrived since the last run and correct the table of visits."""
    log, table = paths.table("events"), paths.table("visits")
    stored = spark.read.parquet(source).schema
    micros = clock_micros if stored["ts"].dataType.typeName() == "timestamp_ntz" else ts_micros

    def merge(batch: DataFrame, epoch: int) -> None:
        rows = batch.where("ts is not null and user_id is not null")
        purchase = F.coalesce(F.col("event_type") == "purchase", F.lit(False)).alias("purchase")
        rows.select("user_id", "event_id", micros("ts").alias("at"), purchase).distinct().write.mode("overwrite").parquet(f"{log}/epoch={epoch}")
        new = spark.read.parquet(f"{log}/epoch={epoch}").groupBy("user_id").agg(F.min("at").alias("cut"))
        if table_exists(spark, table):
            earlier = _current(spark.read.parquet(table).where(F.col("epoch") < epoch)).select(F.col("user_id").alias("of"), "session_start", "session_end")
            reached = (F.col("user_id") == F.col("of")) & (F.col("session_start") <= F.col("cut")) & (F.col("session_end") >= F.col("cut") - GAP)
            new = new.join(earlier, reached, "left").groupBy("user_id").agg(F.least(F.min("cut"), F.min("session_start")).alias("cut"))
        cuts = stash(new, "visit-cuts")
        earliest = cuts.agg(F.min("cut")).first()[0]
        if earliest is None:
            return
        known = spark.read.parquet(log).where((F.col("epoch") <= epoch) & (F.col("at") >= earliest)).drop("epoch")
        again = known.join(cuts, "user_id").where("at >= cut").drop("cut").distinct()
        visits(again).withColumn("cut", F.lit(None).cast("long")).unionByName(cuts, allowMissingColumns=True).write.mode("overwrite").parquet(f"{table}/epoch={epoch}")

    events = read_stream(spark, source, stored, max_files).select("event_id", "user_id", "event_type", "ts")
    query = events.writeStream.option("checkpointLocation", paths.checkpoint("visits")).foreachBatch(merge).trigger(availableNow=True).start()
    run_until_done(query)


def read_event_sessions(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The visits as of the last batch."""
    found = _current(spark.read.parquet(paths.table("visits")))
    return found.withColumns({c: F.timestamp_micros(c) for c in ("session_start", "session_end")})
