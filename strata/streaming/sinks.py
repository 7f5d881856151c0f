"""Stream sources and exactly-once sinks.

A micro-batch is written with ``foreachBatch`` to ``<table>/epoch=<id>`` in
overwrite mode. Spark replays an epoch after a failure with the same id and the
same rows, so a replay replaces what a failed attempt may have left, and the
checkpoint makes restarts resume after the last committed epoch: nothing is lost
or repeated. Stateful operators (aggregates, de-duplication) keep their state in
the checkpoint's state store.

A table built from an update-mode stream holds, per key, every emitted version;
readers take each key's version from the highest epoch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream over a table folder, or over a single file (its folder, filtered to that name)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def epoch_writer(table_path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/epoch={epoch_id}")

    return write


STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_IN_MEMORY_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB instead of executor heap, unless the session chose a provider.

    Per-record de-duplication state grows with the data; RocksDB keeps it on local
    disk with checkpointed snapshots, so it neither exhausts memory nor is lost with
    an executor.
    """
    current = spark.conf.get(STATE_PROVIDER_CONF, _IN_MEMORY_PROVIDER)
    if current.split(".")[-1] == _IN_MEMORY_PROVIDER.split(".")[-1]:
        spark.conf.set(STATE_PROVIDER_CONF, _ROCKSDB_PROVIDER)


def start_to_sink(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    disk_backed_state(stream.sparkSession)
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(epoch_writer(table_path))
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_until_done(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now stream to drain, then surface any failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def run_all_until_done(*queries: StreamingQuery) -> None:
    """Wait for several available-now streams; when one fails, stop the others."""
    try:
        for query in queries:
            run_until_done(query)
    finally:
        for query in queries:
            query.stop()


def read_epochs(spark: SparkSession, table_path: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows written by a stream, with their ``epoch``; empty when nothing was written."""
    try:
        return spark.read.parquet(table_path)
    except Exception:
        if schema is None:
            raise
        return spark.createDataFrame([], T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())]))


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key's row from the highest epoch (one row per key and epoch in an update-mode log)."""
    others = [c for c in log.columns if c not in keys and c != "epoch"]
    picked = F.max_by(F.struct(*others), F.col("epoch")).alias("_row")
    return log.groupBy(*keys).agg(picked).select(*keys, "_row.*")
