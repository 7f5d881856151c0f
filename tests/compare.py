"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import duckdb

TABLES = ["customer_purchases", "landing_batches", "purchase_feed", "profile_updates", "score_requests", "partner_purchases", "events"]


def duck(source_dir: str, time_zone: str = "UTC") -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{time_zone}'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def rows_of_spark(df, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall())


def _close(a: tuple, b: tuple, digits: int) -> bool:
    return all(math.isclose(x, y, rel_tol=10.0 ** (1 - digits), abs_tol=1e-12) if isinstance(x, float) and isinstance(y, float) else x == y for x, y in zip(a, b))


def unmatched(got: Counter, want: Counter, digits: int) -> tuple[list, list]:
    """Rows of either side without a partner on the other; numbers may differ in their last digits."""
    groups = defaultdict(lambda: ([], []))
    for side, rows in enumerate((got - want, want - got)):
        for row in rows.elements():
            groups[tuple(None if isinstance(v, float) else v for v in row)][side].append(row)
    extra, missing = [], []
    for ours, theirs in groups.values():
        for row in ours:
            partner = next((other for other in theirs if _close(row, other, digits)), None)
            theirs.remove(partner) if partner else extra.append(row)
        missing += theirs
    return extra, missing


def assert_same(spark_df, con, sql: str, digits: int = 9) -> None:
    got = rows_of_spark(spark_df, digits)
    want = rows_of_duck(con, sql, digits)
    extra, missing = unmatched(got, want, digits)
    if extra or missing:
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}\n"
            f"only in spark: {extra[:5]}\nonly in sql: {missing[:5]}"
        )
