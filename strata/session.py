"""Where jobs keep their working tables: new folders under the session's shared folder.

The folder is the one that ``spark.checkpoint.dir`` names. On a cluster it must be on a file
system that the driver and all executors share, so that a lost executor loses no stored rows.
Spark refuses to set this option on a running session, so it is never set or guessed here.
Working tables are never deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of the session; an error names the missing setting."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(f"this job stores tables: build the session with {CHECKPOINT_CONF} set to a folder that driver and executors share")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new path for one run of a job, under the shared folder; whatever writes there creates it."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stash(df: DataFrame, name: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` once to a new table in the shared checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the rows only once,
    and every later use reads the same stored rows. ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = run_dir(spark, name) + "/rows"
    df.write.mode("overwrite").options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
