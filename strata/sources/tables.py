"""Layered tables on files: typed binding, partitioned overwrite, schema-checked writes, compaction.

Storage split. Directory names cannot hold every string byte for byte (empty
text becomes NULL, long values exceed name limits, some characters are
escaped), so a table split by a column is written with a derived key column
``<column>_part``: the value itself when it is a declared label, else one of
``OTHER_PARTS`` directories by its hash, so dirty labels never add directories. The
real column stays in the data files and comes back unchanged; rows with equal
values always share a directory. Readers drop the key columns
and return the declared columns in order.

Versions. Every write of a table goes to a new folder inside the table's own. Once it is complete, a small
pointer file in ``_current`` names the folders that make up the table; the newest readable pointer counts. So
readers find a whole table at every moment, nothing is renamed or copied, and a failed write changes nothing. Folders
without pointers are read as plain tables.

Deletion. Only files that this process wrote are ever removed: what a failed write left, and files whose rows
were erased. Replaced versions stay.

Compaction. Each storage partition is rewritten into ``ceil(rows / target)``
files, never more than it had. Rows are routed to (partition, slot) pairs, so a
partition holding a large share of the table is written by many tasks at once
instead of one.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schema

PART_SUFFIX = "_part"
KNOWN_LABELS = [*schema.EDUCATION_LEVELS, *schema.PRODUCT_CATEGORIES, *schema.INCOME_LABELS]
OTHER_PARTS = 16
POINTERS = "_current"
#: Versions are folders of this storage key, so that Spark reads several of them as one table.
VERSION = f"version{PART_SUFFIX}"

#: Folders that this process created and wrote.
_written: set[str] = set()


def storage_key(col: Column | str) -> Column:
    """The directory key of a value: itself when declared, else ``h0`` to ``h15`` by hash; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(KNOWN_LABELS), c).when(c.isNotNull(), F.concat(F.lit("h"), F.pmod(F.xxhash64(c), F.lit(OTHER_PARTS))))


def conform(df: DataFrame, schema: T.StructType, required: Sequence[str] = ()) -> DataFrame:
    """Bind rows to a declared schema: columns in declared order, each cast to its type.

    Casts run under the session's ANSI setting, so a value that does not fit raises.
    A NULL in a ``required`` column raises as well. A missing column raises at analysis.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.name in required:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in required column {f.name}"))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def cluster_by_keys(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Send equal keys to the same task, so each storage partition is written by few tasks.

    Without a count, the rebalance hint lets adaptive execution split a hot key over
    several tasks instead of writing it from one.
    """
    if partitions:
        return df.repartition(partitions, *keys)
    return df.hint("rebalance", *keys)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    rebalance: bool = True,
    check: Callable[[str], None] | None = None,
) -> None:
    """Replace a table's contents and schema, split on storage by ``partition_by``.

    ``check`` gets the path of the complete new rows before readers see them; if it raises, the old table stays.

    Rows are rebalanced by their storage keys first (AQE splits a hot key over several
    tasks), so each task writes few files and no task holds a whole large partition. Without ``rebalance`` every
    task writes the rows it has, which moves none of them but gives more files: for tables that are compacted later.
    """
    parts, out = _split(df, partition_by, rebalance)

    def write(new: str) -> None:
        _writer(out, fmt).partitionBy(*parts).save(new)
        if check:
            check(new)

    replace_table(df.sparkSession, path, write)


def _writer(df: DataFrame, fmt: str) -> DataFrameWriter:
    """Tables are written once and read often, so Parquet files are packed more tightly than by default."""
    return df.write.format(fmt).options(**({"compression": "zstd"} if fmt == "parquet" else {}))


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Add rows to a table written by :func:`write_table` with the same ``partition_by``; readers see all of them at once."""
    parts, out = _split(df, partition_by, True)
    spark = df.sparkSession
    added = _write_version(spark, path, _writer(out, fmt).partitionBy(*parts).save)
    version = _current(spark, path) or {"folders": [], "without": []}
    _publish(spark, path, version["folders"] + [added], version["without"])


def _split(df: DataFrame, partition_by: Sequence[str], rebalance: bool) -> tuple[list[str], DataFrame]:
    parts = [f"{c}{PART_SUFFIX}" for c in partition_by]
    out = df.withColumns({p: storage_key(c) for p, c in zip(parts, partition_by)})
    return parts, cluster_by_keys(out, parts) if parts and rebalance else out


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """A table's rows with storage keys dropped; declared columns in order when a schema is given."""
    df = load(spark, path, fmt)
    keep = [c for c in df.columns if not c.endswith(PART_SUFFIX)]
    if schema is not None:
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return df.select(*keep)


def read_where(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    column: str,
    values: Sequence[str],
    fmt: str = "parquet",
) -> DataFrame:
    """Rows of a split table whose ``column`` is one of ``values``, reading only their directories.

    The filter is stated on the storage key as well as on the value, so Spark prunes
    storage partitions (``PartitionFilters``) and then checks the exact value, which
    also settles the rare case of two values sharing a hashed key.
    """
    raw = load(spark, path, fmt)
    keys = [storage_key(F.lit(v)) for v in values]
    key_match = F.col(f"{column}{PART_SUFFIX}").isin(*keys) if keys else F.lit(False)
    rows = raw.where(key_match & F.col(column).isin(*values))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _place(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """A path and its file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _pointer_names(spark: SparkSession, path: str) -> list[str] | None:
    """The names of a table's pointers, newest first; None for a plain folder."""
    place, fs = _place(spark, f"{path.rstrip('/')}/{POINTERS}")
    return sorted((f.getPath().getName() for f in fs.listStatus(place)), reverse=True) if fs.exists(place) else None


def _current(spark: SparkSession, path: str) -> dict[str, list[str]] | None:
    """The folders of a table's newest version and the files in them that no longer belong to it."""
    for name in _pointer_names(spark, path) or []:
        place, fs = _place(spark, f"{path.rstrip('/')}/{POINTERS}/{name}")
        stream = fs.open(place)
        try:
            return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        except json.JSONDecodeError:  # still being written, or broken off
            continue
        finally:
            stream.close()
    return None


def _publish(spark: SparkSession, path: str, folders: list[str], without: Sequence[str] = ()) -> None:
    """Let readers find these folders as the table. Of two writers that publish at the same time, one fails."""
    newest = next((int(name) for name in _pointer_names(spark, path) or []), 0)
    place, fs = _place(spark, f"{path.rstrip('/')}/{POINTERS}/{newest + 1:012d}")
    stream = fs.create(place, False)
    stream.writeBytes(json.dumps({"folders": folders, "without": list(without)}))
    stream.close()
    spark.catalog.refreshByPath(path)


def load(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The stored rows of a table's newest version, storage keys included, or of a plain folder."""
    version = _current(spark, path)
    if version is None:
        return spark.read.format(fmt).load(path)
    rows = spark.read.format(fmt).option("basePath", path).load([f"{path.rstrip('/')}/{name}" for name in version["folders"]]).drop(VERSION)
    return rows.where(~F.col("_metadata.file_path").isin(version["without"])) if version["without"] else rows


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there are rows to read: a published version, or a plain folder."""
    if _pointer_names(spark, path) is not None:
        return _current(spark, path) is not None
    place, fs = _place(spark, path)
    return fs.exists(place)


def _write_version(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Write a new folder inside the table's and return its name. What a failed write left of it is removed."""
    pointers, fs = _place(spark, f"{path.rstrip('/')}/{POINTERS}")
    fs.mkdirs(pointers)
    name = f"{VERSION}=v{uuid.uuid4().hex[:12]}"
    folder = f"{path.rstrip('/')}/{name}"
    try:
        write(folder)
    except BaseException:
        fs.delete(_place(spark, folder)[0], True)
        raise
    _written.add(folder)
    return name


def replace_table(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` store a new version of a table in the folder it is given, and publish it once it is complete."""
    _publish(spark, path, [_write_version(spark, path, write)])


def erase_rows(spark: SparkSession, path: str, doomed: DataFrame, fmt: str = "parquet") -> list[str]:
    """Erase the rows whose key is in the only column of ``doomed``, rewriting only the files that hold such rows.

    Readers see all of these rows or none. Afterwards the replaced files are removed, and so are earlier versions of
    the table, as far as this process wrote them. Returns the files and folders that still hold erased rows because
    another run wrote them: their owner must remove them.
    """
    version = _current(spark, path)
    if version is None:
        raise ValueError(f"{path} has no published version")
    rows, key = load(spark, path, fmt), doomed.columns[0]
    file = F.col("_metadata.file_path")
    held = rows.select(key, file.alias("file")).join(doomed, key, "left_semi").select("file").distinct()
    files = [r.file for r in held.toLocalIterator()]
    if files:
        rest = rows.where(file.isin(files)).join(doomed, key, "left_anti").select(*rows.columns)
        parts = storage_partitions(rows)
        # Each task reads whole files of few storage partitions, so the rest is written where it is read.
        added = _write_version(spark, path, _writer(rest, fmt).partitionBy(*parts).save)
        version = {"folders": version["folders"] + [added], "without": version["without"] + files}
        _publish(spark, path, **version)
    left = _remove_files(spark, path, version["folders"], version["without"])
    if left != version["without"]:
        _publish(spark, path, version["folders"], left)
    return left + _remove_versions(spark, path, version["folders"])


def _remove_files(spark: SparkSession, path: str, folders: list[str], files: list[str]) -> list[str]:
    """Remove the given files from the folders that this process wrote; return the others."""
    plain = lambda uri: spark.sparkContext._jvm.java.net.URI(uri).getPath()
    unwanted = {plain(uri): uri for uri in files}
    for name in folders if files else []:
        folder = f"{path.rstrip('/')}/{name}"
        if folder in _written:
            place, fs = _place(spark, folder)
            found = fs.listFiles(place, True)
            while found.hasNext():
                stored = found.next().getPath()
                if unwanted.pop(stored.toUri().getPath(), None):
                    fs.delete(stored, False)
    return list(unwanted.values())


def _remove_versions(spark: SparkSession, path: str, current: list[str]) -> list[str]:
    """Remove the folders of earlier versions that this process wrote; return the others."""
    place, fs = _place(spark, path)
    left = []
    for name in sorted(f.getPath().getName() for f in fs.listStatus(place)):
        folder = f"{path.rstrip('/')}/{name}"
        if not name.startswith(VERSION) or name in current:
            continue
        if folder in _written:
            fs.delete(_place(spark, folder)[0], True)
            _written.discard(folder)
        else:
            left.append(folder)
    return left


class SchemaMismatch(ValueError):
    """A write would change a table's stored schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields if not f.name.endswith(PART_SUFFIX)]


def write_schema_checked(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite a table's rows, keeping its stored schema; refuse rows of another schema.

    Nullability is ignored. On refusal the stored table is untouched.
    """
    if table_exists(spark, path):
        stored = load(spark, path, fmt).schema
        if _shape(stored) != _shape(df.schema):
            raise SchemaMismatch(f"schema of {path} is {_shape(stored)}, new rows have {_shape(df.schema)}")
    replace_table(spark, path, _writer(df, fmt).save)


def _norm_path(p: str) -> str:
    if p.startswith("file:"):
        p = p[len("file:") :]
    return os.path.normpath(p) if "://" not in p else p.rstrip("/")


def check_destination(src: str, dst: str) -> None:
    s, d = _norm_path(src), _norm_path(dst)
    if d == s or d.startswith(s.rstrip("/") + "/"):
        raise ValueError(f"destination {dst} equals or lies inside source {src}")


def storage_partitions(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.endswith(PART_SUFFIX)]


def file_counts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Per storage partition of a table: rows and data files (from each row's file path)."""
    raw = load(spark, path, fmt)
    parts = storage_partitions(raw)
    return raw.groupBy(*parts).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col("_metadata.file_path")).alias("files"),
    )


def compact(
    spark: SparkSession,
    src: str,
    dst: str,
    target_rows_per_file: int = 4_000_000,
    fmt: str = "parquet",
) -> DataFrame:
    """Rewrite the table at ``src`` into fewer files per storage partition at ``dst``.

    Refuses a destination equal to or inside the source before reading anything. Each
    partition gets ``min(files before, ceil(rows / target))`` slots; every row goes to a
    slot by a hash of its values, and the rows are repartitioned by (partition, slot),
    so each slot is written by one task and no partition gets more files than before.
    Returns the per-partition file counts before compaction.
    """
    check_destination(src, dst)
    raw = load(spark, src, fmt)
    parts = storage_partitions(raw)
    data_cols = [c for c in raw.columns if c not in parts]
    keys = parts or ["_whole"]
    keyed = raw if parts else raw.withColumn("_whole", F.lit(0))
    stats = keyed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(F.col("_metadata.file_path")).alias("_files"),
    )
    slots = F.greatest(
        F.lit(1),
        F.least(F.col("_files"), F.ceil(F.col("_rows") / F.lit(target_rows_per_file)).cast("long")),
    )
    slot_counts = stats.withColumn("_slots", slots).select(*[F.col(k).alias(f"_s_{k}") for k in keys], "_slots")
    # One row per directory, and their number is bounded, so the table itself is shuffled once.
    # Null-safe: the partition of NULL values gets its own slot count like any other.
    on = [keyed[k].eqNullSafe(slot_counts[f"_s_{k}"]) for k in keys]
    routed = (
        keyed.join(F.broadcast(slot_counts), on, "left")
        .drop(*[f"_s_{k}" for k in keys])
        .withColumn("_slot", F.pmod(F.xxhash64(*data_cols), F.col("_slots")))
        .repartition(*[F.col(k) for k in keys], F.col("_slot"))
    )
    replace_table(spark, dst, _writer(routed.select(*data_cols, *parts), fmt).partitionBy(*parts).save)
    return stats.drop("_whole")


def total_files(spark: SparkSession, path: str, fmt: str = "parquet") -> int:
    row = file_counts(spark, path, fmt).agg(F.sum("files")).first()
    return int(row[0] or 0)
