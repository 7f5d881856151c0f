"""Banding of numeric columns into labelled ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata import schema


def band(col: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label a value by the first edge it lies below; the last label takes the rest.

    Lower edges belong to the higher band. A NULL or NaN value compares as not below
    any edge, so it gets the last label, exactly as a ``CASE WHEN x < e ...`` chain does.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("labels must have one more entry than edges")
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for edge, label in zip(edges, labels[:-1]):
        expr = F.when(c < F.lit(edge), F.lit(label)) if expr is None else expr.when(c < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1])) if expr is not None else F.lit(labels[-1])


def income_band(col: Column | str = "income") -> Column:
    return band(col, schema.INCOME_EDGES, schema.INCOME_LABELS)


def age_band(col: Column | str = "age") -> Column:
    return band(col, schema.AGE_EDGES, schema.AGE_LABELS)
