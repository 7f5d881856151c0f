"""Data-quality checks as report rows, one scan per table.

A table's checks are answered by a single aggregate over it (row count, NULL
counts, date extent); schema checks come from the table's schema without a scan.
The answers are reshaped into report rows ``(layer, table_name, check_name,
column_name, observed, expected, passed)``. A check never raises: a missing
column or an empty table yields a failed row instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["layer", "table_name", "check_name", "column_name", "observed", "expected", "passed"]


class QualityFailure(RuntimeError):
    """Raised by :func:`require` when a report holds a failed check."""


def _row(check: str, column: str | None, observed: Column, expected: str, passed: Column) -> Column:
    return F.struct(
        F.lit(check).alias("check_name"),
        F.lit(column).cast("string").alias("column_name"),
        observed.cast("string").alias("observed"),
        F.lit(expected).alias("expected"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
    )


def run_checks(
    df: DataFrame,
    layer: str,
    table_name: str,
    *,
    min_rows: int | None = None,
    not_empty: bool = False,
    columns: Sequence[str] | None = None,
    types: Mapping[str, str] | None = None,
    not_null: Sequence[str] = (),
    date_range: tuple[str, int, int] | None = None,
) -> DataFrame:
    """Report rows for the requested checks on one table, computed in one aggregate."""
    present = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(not_null):
        if c in present:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null{i}"))
    if date_range is not None and date_range[0] in present:
        aggs += [F.min(date_range[0]).alias("_dmin"), F.max(date_range[0]).alias("_dmax")]
    reads_rows = min_rows is not None or not_empty or not_null or date_range is not None
    one = (df if reads_rows else df.limit(0)).agg(*aggs)

    rows: list[Column] = []
    n = F.col("_rows")
    if min_rows is not None:
        rows.append(_row("min_rows", None, n, f">={min_rows}", n >= min_rows))
    if not_empty:
        rows.append(_row("not_empty", None, n, ">0", n > 0))
    if columns is not None:
        observed = ",".join(sorted(present, key=lambda s: s.encode()))
        expected = ",".join(sorted(columns, key=lambda s: s.encode()))
        rows.append(_row("columns", None, F.lit(observed), expected, F.lit(set(present) == set(columns))))
    for c, t in (types or {}).items():
        got = present.get(c, "missing")
        rows.append(_row("type", c, F.lit(got), t, F.lit(got == t)))
    for i, c in enumerate(not_null):
        if c in present:
            rows.append(_row("not_null", c, F.col(f"_null{i}"), "0", F.col(f"_null{i}") == 0))
        else:
            rows.append(_row("not_null", c, F.lit("missing"), "0", F.lit(False)))
    if date_range is not None:
        c, lo, hi = date_range
        expected = f"{lo}..{hi}"
        if c in present:
            y1, y2 = F.year("_dmin"), F.year("_dmax")
            observed = F.when(
                F.col("_dmin").isNull(), F.lit("none")
            ).otherwise(F.concat(F.lpad(y1.cast("string"), 4, "0"), F.lit(".."), F.lpad(y2.cast("string"), 4, "0")))
            rows.append(_row("date_range", c, observed, expected, (y1 >= lo) & (y2 <= hi)))
        else:
            rows.append(_row("date_range", c, F.lit("missing"), expected, F.lit(False)))
    report = one.select(F.inline(F.array(*rows)))
    return report.select(F.lit(layer).alias("layer"), F.lit(table_name).alias("table_name"), "*").select(
        *REPORT_COLUMNS
    )


def require(report: DataFrame) -> DataFrame:
    """Raise :class:`QualityFailure` when any check in the report failed; else return it."""
    failed = report.where(~F.col("passed")).collect()
    if failed:
        lines = [f"{r.layer}.{r.table_name} {r.check_name} {r.column_name}: {r.observed} vs {r.expected}" for r in failed]
        raise QualityFailure("quality checks failed:\n" + "\n".join(lines))
    return report
