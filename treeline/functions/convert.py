"""Column expressions that turn text into typed values without Python.

All conversions use ``try_cast`` behind a pattern check, so they give NULL for bad
input whatever the session's ANSI setting is, and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from treeline.schemas import DECIMAL

# Whole-text patterns for numbers written plainly.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# The stricter forms used when loading export lines: a minus sign at most.
EXPORT_INTEGER_TEXT = r"^-?[0-9]+\z"
EXPORT_DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def integer_from_text(col: Column | str) -> Column:
    """Text of nothing but an optional sign and digits, in bigint range; else NULL."""
    t = _c(col)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def decimal_from_text(col: Column | str) -> Column:
    """Plain decimal text (optional sign, digits, optional fraction) as decimal(18,6), half-up; else NULL."""
    t = _c(col)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(DECIMAL))


def flag_from_text(col: Column | str) -> Column:
    """NULL stays NULL, exactly '0' is false, any other text is true."""
    c = _c(col)
    return F.when(c.isNotNull(), c != F.lit("0"))


def integer_fails(col: Column | str) -> Column:
    """True where non-null text does not convert with :func:`integer_from_text`."""
    return _c(col).isNotNull() & integer_from_text(col).isNull()


def decimal_fails(col: Column | str) -> Column:
    """True where non-null text does not convert with :func:`decimal_from_text`."""
    return _c(col).isNotNull() & decimal_from_text(col).isNull()


def utc_date(moment: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400).cast("int"))
