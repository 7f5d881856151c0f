"""Strict binding of text fields to typed values.

A field binds only when its whole text has the expected form; anything else
(thousands separators, decimal commas, exponents, words, placeholders, other
date layouts) yields NULL. Only blanks and tabs around a number or date are
tolerated; a line break is not. All checks are JVM-side regular expressions and ``try_`` casts, so
binding stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^-?[0-9]+\z"
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_blanks(col: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs (nothing else)."""
    return F.regexp_replace(_c(col), r"^[ \t]+|[ \t]+\z", "")


def bind_int(col: Column | str) -> Column:
    """An optional '-' and ASCII digits fitting a 32-bit integer; else NULL."""
    s = strip_blanks(col)
    return F.when(s.rlike(_INTEGER), s.try_cast("int"))


def bind_double(col: Column | str) -> Column:
    """An optional '-', ASCII digits and an optional '.digits' part, as the nearest double; else NULL."""
    s = strip_blanks(col)
    return F.when(s.rlike(_DECIMAL), s.try_cast("double"))


def bind_date(col: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text naming a real calendar day; else NULL.

    The Gregorian calendar has no year 0, so ``0000-..`` does not bind.
    """
    s = strip_blanks(col)
    return F.when(s.rlike(_ISO_DATE) & ~s.startswith("0000"), F.try_to_date(s, "yyyy-MM-dd"))


def bind_text(col: Column | str) -> Column:
    """Any non-NULL text binds as it is."""
    return _c(col)


BINDERS = {"int": bind_int, "double": bind_double, "date": bind_date, "string": bind_text}
