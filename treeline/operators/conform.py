"""Typing and validation of directory rows.

Runway fields arrive as text.  Integers, decimals and flags are converted with
column expressions; a bad value becomes NULL.  The audits list what a conversion
loses and which required fields are missing, one row per (row, field), so a data
team can fix the source rather than finding out from a failed search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeline.functions.convert import (
    decimal_fails,
    decimal_from_text,
    flag_from_text,
    integer_fails,
    integer_from_text,
)
from treeline.schemas import (
    AIRPORT_REQUIRED,
    RUNWAY_DECIMAL_FIELDS,
    RUNWAY_FLAG_FIELDS,
    RUNWAY_INTEGER_FIELDS,
    RUNWAY_REQUIRED,
    RUNWAYS,
)


def typed_runway_columns(source: Column | None = None) -> list[Column]:
    """The 20 runway columns typed, ``id`` renamed ``runway_id``, in declared order.

    Fields are read as columns, or from the struct column ``source`` when given
    (its id field may already be called ``runway_id``).
    """
    out = []
    for name in RUNWAYS.names:
        if source is None:
            src = F.col(name)
        else:
            src = source["runway_id" if name == "id" else name]
        if name in RUNWAY_INTEGER_FIELDS:
            out.append(integer_from_text(src).alias(name))
        elif name in RUNWAY_DECIMAL_FIELDS:
            out.append(decimal_from_text(src).alias(name))
        elif name in RUNWAY_FLAG_FIELDS:
            out.append(flag_from_text(src).alias(name))
        elif name == "id":
            out.append(src.alias("runway_id"))
        else:
            out.append(src.alias(name))
    return out


def typed_runways(runways: DataFrame) -> DataFrame:
    """One typed row per runway row, repeats kept; ``id`` becomes ``runway_id``."""
    return runways.select(*typed_runway_columns())


def _any(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out


def airport_fails() -> Column:
    """True for an airport row lacking a field the directory requires."""
    return _any([F.col(f).isNull() for f in AIRPORT_REQUIRED])


def runway_fails() -> Column:
    """True for a runway row a strict search rejects: a required field missing or a bad integer."""
    return _any([F.col(f).isNull() for f in RUNWAY_REQUIRED] + [integer_fails(f) for f in RUNWAY_INTEGER_FIELDS])


def runway_conversion_audit(runways: DataFrame) -> DataFrame:
    """(runway_id, airport_ref, field, raw_value) for each non-null text that fails its conversion."""
    checks = [
        F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value"), integer_fails(f).alias("failed"))
        for f in RUNWAY_INTEGER_FIELDS
    ] + [
        F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value"), decimal_fails(f).alias("failed"))
        for f in RUNWAY_DECIMAL_FIELDS
    ]
    # explode + where stays inside whole-stage codegen (a lambda filter would not).
    checked = runways.select(F.col("id").alias("runway_id"), "airport_ref", F.explode(F.array(*checks)).alias("c"))
    return checked.where(F.col("c.failed")).select(
        "runway_id", "airport_ref", F.col("c.field").alias("field"), F.col("c.raw_value").alias("raw_value")
    )


def missing_fields(required: list[str]) -> Column:
    """The names of the required fields that are NULL in a row."""
    return F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in required]))


def _missing_fields(df: DataFrame, table: str, required: list[str]) -> DataFrame:
    missing = F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in required])
    checked = df.select(
        F.lit(table).alias("table_name"), F.col("id").cast("bigint").alias("id"), F.explode(missing).alias("field")
    )
    return checked.where(F.col("field").isNotNull())


def required_field_audit(airports: DataFrame, runways: DataFrame) -> DataFrame:
    """(table_name, id, field) for every airport or runway row lacking a required field."""
    return _missing_fields(airports, "airports", AIRPORT_REQUIRED).unionByName(
        _missing_fields(runways, "runways", RUNWAY_REQUIRED)
    )
