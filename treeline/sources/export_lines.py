"""Parse lines of a CSV export into a typed table, and say why a line is dropped.

A line is a record when it splits into exactly as many fields as the descriptor
declares.  Fields are comma-separated; a field is either wholly in double quotes
(a doubled quote is one quote, commas are text) or unquoted with no quote at all.
An empty field, quoted or not, is NULL.  Every field must convert to its declared
type.  Text is kept exactly as written.

Each line is judged on its own, so the rules work the same in batch and in a
stream, and any partitioning of the lines gives the same result.  Everything is a
column expression (regular expressions and ``try_cast``), so parsing runs inside
whole-stage codegen on the executors.

Reasons, first that applies: ``blank`` (empty line), ``quoting`` (a quote inside
an unquoted field, or an unclosed quote), ``field_count`` and ``type`` (a field
that does not convert; header lines land here).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeline.functions.convert import EXPORT_DECIMAL_TEXT, EXPORT_INTEGER_TEXT
from treeline.schemas import Descriptor

# One CSV field: quoted (with "" for a quote) or unquoted without quotes and commas.
# Possessive quantifiers keep the Java regex engine from deep backtracking on long fields.
FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
WELL_QUOTED_LINE = rf"^(?:{FIELD})(?:,(?:{FIELD}))*+\z"
# Applied to ',' + line: every field follows a comma, so no match is ever empty
# (an empty match would make the scan skip the next character).
FIELD_SPLIT = rf",({FIELD})"

DOUBLE_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

REASONS = ("blank", "quoting", "field_count", "type")


def _unquote(raw: Column) -> Column:
    """Field text without its quotes (a doubled quote is one quote); NULL for an empty field."""
    inner = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"')
    return F.nullif(F.when(raw.startswith('"'), inner).otherwise(raw), F.lit(""))


def _typed(value: Column, type_name: str) -> Column:
    """Converted value, or NULL when the text does not convert."""
    if type_name == "String":
        return value
    if type_name == "Long":
        return F.when(value.rlike(EXPORT_INTEGER_TEXT), value.try_cast("bigint"))
    if type_name == "Integer":
        return F.when(value.rlike(EXPORT_INTEGER_TEXT), value.try_cast("int"))
    if type_name == "BigDecimal":
        return F.when(value.rlike(EXPORT_DECIMAL_TEXT), value.try_cast("decimal(18,6)"))
    if type_name == "Double":
        return F.when(value.rlike(DOUBLE_TEXT), value.try_cast("double"))
    if type_name == "Boolean":
        return F.when(value.isin("true", "false"), value == F.lit("true"))
    if type_name == "Date":
        return F.when(value.rlike(DATE_TEXT), value.try_cast("date"))
    raise ValueError(f"unknown type name {type_name!r}")


def split_lines(lines: DataFrame, line_col: str, keep: list[str]) -> DataFrame:
    """One projection that splits and unquotes each line once: ``_values`` and flags."""
    line = F.col(line_col)
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_SPLIT), 1)
    return lines.select(
        *keep,
        F.transform(fields, _unquote).alias("_values"),
        (line == F.lit("")).alias("_blank"),
        line.rlike(WELL_QUOTED_LINE).alias("_well_quoted"),
    )


def typed_and_reason(descriptor: Descriptor) -> tuple[dict[str, Column], Column]:
    """Typed value of each declared column, and the reason a line is dropped (NULL if kept)."""
    values = F.col("_values")
    value = {name: F.try_element_at(values, F.lit(i + 1)) for i, name in enumerate(descriptor.names)}
    typed = {
        name: _typed(value[name], t).cast(descriptor.schema[name].dataType) for name, t in descriptor.columns
    }
    checks = [value[n].isNull() | typed[n].isNotNull() for n, t in descriptor.columns if t != "String"]
    all_convert = F.lit(True)
    for c in checks:
        all_convert = all_convert & c
    reason = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(~F.col("_well_quoted"), F.lit("quoting"))
        .when(F.size(values) != F.lit(descriptor.width), F.lit("field_count"))
        .when(~all_convert, F.lit("type"))
    )
    return typed, reason


def classify_lines(lines: DataFrame, descriptor: Descriptor, line_col: str = "line") -> DataFrame:
    """Add the typed columns of ``descriptor`` and a ``reason`` column (NULL for kept lines).

    The typed columns keep their declared names; on a dropped line they are NULL.
    Input columns other than the typed names are kept as they are.
    """
    kept_cols = [c for c in lines.columns if c not in descriptor.names]
    typed, reason = typed_and_reason(descriptor)
    return split_lines(lines, line_col, kept_cols).select(
        *kept_cols,
        *[F.when(reason.isNull(), typed[name]).alias(name) for name in descriptor.names],
        reason.alias("reason"),
    )


def parse_lines(lines: DataFrame, descriptor: Descriptor, line_col: str = "line") -> DataFrame:
    """Kept records of ``lines`` as a table with the descriptor's columns and types.

    One row per kept line; repeated lines give repeated rows.  Records are emitted by
    a generator (zero or one per line) rather than a filter, so the optimizer has no
    predicate to push below the split and each line is split exactly once.
    """
    typed, reason = typed_and_reason(descriptor)
    record = F.struct(*[typed[name].alias(name) for name in descriptor.names])
    return split_lines(lines, line_col, []).select(F.inline(F.when(reason.isNull(), F.array(record))))


def malformed_lines(lines: DataFrame, descriptor: Descriptor, line_col: str = "line") -> DataFrame:
    """Lines of ``lines`` that ``parse_lines`` drops, with all input columns and a ``reason``."""
    keep = list(lines.columns)
    _, reason = typed_and_reason(descriptor)
    dropped = F.struct(*[F.col(c).alias(c) for c in keep], reason.alias("reason"))
    return split_lines(lines, line_col, keep).select(F.inline(F.when(reason.isNotNull(), F.array(dropped))))
