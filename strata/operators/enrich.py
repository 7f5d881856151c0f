"""Derived columns: calendar parts of a date and income and age bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.bands import age_band, income_band


def derive_columns(
    df: DataFrame,
    date_column: str = "purchase_date",
    income_column: str = "income",
    age_column: str = "age",
) -> DataFrame:
    """Append ``purchase_year``, ``purchase_month``, ``income_category`` and ``age_group``.

    One projection, no filtering: a NULL date gives NULL parts, and the band chains
    give NULL or NaN inputs their last label.
    """
    return df.withColumns(
        {
            "purchase_year": F.year(date_column),
            "purchase_month": F.month(date_column),
            "income_category": income_band(income_column),
            "age_group": age_band(age_column),
        }
    )
