"""Normalisation of free-form category labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: blanks, tabs, newlines, no-break spaces.
_SPACE = r"\p{IsWhite_Space}"


def canonical_text(col: Column | str) -> Column:
    """Trim white space, lower-case, and join inner white-space runs with '_'."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.regexp_replace(c, rf"^{_SPACE}+|{_SPACE}+$", "")
    return F.regexp_replace(F.lower(trimmed), rf"{_SPACE}+", "_")


def normalize_label(col: Column | str, allowed: Sequence[str]) -> Column:
    """The canonical form of a label when it is one of ``allowed``, else NULL."""
    canon = canonical_text(col)
    return F.when(canon.isin(list(allowed)), canon)
