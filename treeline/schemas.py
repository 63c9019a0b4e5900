"""Table descriptors: the declared, ordered columns and types of each export table.

A descriptor is a path plus an ordered list of (name, type name) pairs.  Type names
are case-sensitive and map to Spark types; an unknown name is an error, raised as
soon as the descriptor is built so a bad descriptor never reaches a job.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import types as T

# Descriptor type names and the Spark types they declare.
TYPE_NAMES: dict[str, T.DataType] = {
    "String": T.StringType(),
    "Integer": T.IntegerType(),
    "Long": T.LongType(),
    "Double": T.DoubleType(),
    "Boolean": T.BooleanType(),
    "Date": T.DateType(),
    "BigDecimal": T.DecimalType(18, 6),
}

DECIMAL = T.DecimalType(18, 6)


class DescriptorError(ValueError):
    """A descriptor that cannot be read or names an unknown type."""


@dataclass(frozen=True)
class Descriptor:
    """Declared layout of one CSV export table."""

    name: str
    path: str
    columns: tuple[tuple[str, str], ...]

    def __post_init__(self) -> None:
        if not self.columns:
            raise DescriptorError(f"descriptor {self.name!r} declares no columns")
        for column, type_name in self.columns:
            if type_name not in TYPE_NAMES:
                raise DescriptorError(
                    f"descriptor {self.name!r}: column {column!r} has unknown type {type_name!r}; "
                    f"known types are {', '.join(TYPE_NAMES)}"
                )

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, TYPE_NAMES[t], True) for c, t in self.columns])

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def width(self) -> int:
        return len(self.columns)

    @classmethod
    def from_json(cls, text: str, name: str | None = None) -> "Descriptor":
        """Build a descriptor from its JSON form: {"path": ..., "columns": [{"name", "type"}]}."""
        try:
            doc = json.loads(text)
            path = doc["path"]
            columns = tuple((c["name"], c["type"]) for c in doc["columns"])
        except (ValueError, KeyError, TypeError) as exc:
            raise DescriptorError(f"unreadable descriptor {name or ''}: {exc}") from exc
        if not isinstance(path, str) or not all(isinstance(x, str) for c in columns for x in c):
            raise DescriptorError(f"unreadable descriptor {name or ''}: path and names must be text")
        return cls(name or path, path, columns)

    def to_json(self) -> str:
        return json.dumps({"path": self.path, "columns": [{"name": c, "type": t} for c, t in self.columns]})


# The three export tables of the directory, in file column order.
COUNTRIES = Descriptor(
    "countries",
    "countries.csv",
    (
        ("id", "Long"),
        ("code", "String"),
        ("name", "String"),
        ("continent", "String"),
        ("wikipedia_link", "String"),
        ("keywords", "String"),
    ),
)

AIRPORTS = Descriptor(
    "airports",
    "airports",
    (
        ("id", "Long"),
        ("ident", "String"),
        ("type", "String"),
        ("name", "String"),
        ("latitude_deg", "BigDecimal"),
        ("longitude_deg", "BigDecimal"),
        ("elevation_ft", "Long"),
        ("continent", "String"),
        ("iso_country", "String"),
        ("iso_region", "String"),
        ("municipality", "String"),
        ("scheduled_service", "String"),
        ("gps_code", "String"),
        ("iata_code", "String"),
        ("local_code", "String"),
        ("home_link", "String"),
        ("wikipedia_link", "String"),
        ("keywords", "String"),
    ),
)

# Runways keep every field but the two ids as text at scan; typing is a later step,
# so a bad length never removes a runway from the counts.
RUNWAYS = Descriptor(
    "runways",
    "runways",
    (
        ("id", "Long"),
        ("airport_ref", "Long"),
        ("airport_ident", "String"),
        ("length_ft", "String"),
        ("width_ft", "String"),
        ("surface", "String"),
        ("lighted", "String"),
        ("closed", "String"),
        ("le_ident", "String"),
        ("le_latitude_deg", "String"),
        ("le_longitude_deg", "String"),
        ("le_elevation_ft", "String"),
        ("le_heading_degT", "String"),
        ("le_displaced_threshold_ft", "String"),
        ("he_ident", "String"),
        ("he_latitude_deg", "String"),
        ("he_longitude_deg", "String"),
        ("he_elevation_ft", "String"),
        ("he_heading_degT", "String"),
        ("he_displaced_threshold_ft", "String"),
    ),
)

DESCRIPTORS = {d.name: d for d in (COUNTRIES, AIRPORTS, RUNWAYS)}

# Airport columns renamed so they stay unique next to country columns.
AIRPORT_RENAMES = {
    "id": "airport_id",
    "name": "airport_name",
    "continent": "airport_continent",
    "wikipedia_link": "airport_wikipedia_link",
    "keywords": "airport_keywords",
}
RUNWAY_RENAMES = {"id": "runway_id"}

COUNTRY_COLUMNS = COUNTRIES.names
AIRPORT_COLUMNS = [AIRPORT_RENAMES.get(c, c) for c in AIRPORTS.names]

# Fields the directory requires in a search result; a missing one fails a strict search.
AIRPORT_REQUIRED = [
    "id",
    "ident",
    "type",
    "name",
    "latitude_deg",
    "longitude_deg",
    "continent",
    "iso_country",
    "iso_region",
    "scheduled_service",
]
RUNWAY_REQUIRED = ["id", "airport_ref", "airport_ident"]

# Runway text fields and the type each one is converted to.
RUNWAY_INTEGER_FIELDS = [
    "length_ft",
    "width_ft",
    "le_elevation_ft",
    "le_displaced_threshold_ft",
    "he_elevation_ft",
    "he_displaced_threshold_ft",
]
RUNWAY_DECIMAL_FIELDS = [
    "le_latitude_deg",
    "le_longitude_deg",
    "le_heading_degT",
    "he_latitude_deg",
    "he_longitude_deg",
    "he_heading_degT",
]
RUNWAY_FLAG_FIELDS = ["lighted", "closed"]
