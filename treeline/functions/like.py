"""Search text as a LIKE pattern: '%' + text + '%', compared lower-cased.

In the pattern ``%`` is any run and ``_`` one character; a backslash makes the next
``%``, ``_`` or backslash literal and before anything else is an error.  The text
is never trimmed and accents matter.  Patterns are passed to Spark as values,
never spliced into SQL text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A pattern whose every backslash escapes %, _ or a backslash.
VALID_LIKE_PATTERN = r"^(?:[^\\]++|\\[%_\\])*+\z"


class SearchPatternError(ValueError):
    """Search text with a backslash that escapes nothing."""


def contains_pattern(criteria: str) -> str:
    return f"%{criteria}%"


def is_valid_like(pattern: str) -> bool:
    i = 0
    while i < len(pattern):
        if pattern[i] == "\\":
            if i + 1 >= len(pattern) or pattern[i + 1] not in "%_\\":
                return False
            i += 2
        else:
            i += 1
    return True


def check_criteria(criteria: str) -> str:
    """The contains-pattern of ``criteria``, or :class:`SearchPatternError`."""
    pattern = contains_pattern(criteria)
    if not is_valid_like(pattern):
        raise SearchPatternError(f"search text {criteria!r} has a backslash that escapes nothing")
    return pattern


def lower_like(value: Column, pattern: Column) -> Column:
    """``lower(value) LIKE lower(pattern)``; the pattern may differ per row."""
    return F.like(F.lower(value), F.lower(pattern))


def pattern_column(criteria: Column) -> Column:
    return F.concat(F.lit("%"), criteria, F.lit("%"))


def pattern_is_valid(pattern: Column) -> Column:
    return pattern.rlike(VALID_LIKE_PATTERN)
