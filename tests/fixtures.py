"""A hand-sized directory with the awkward cases: accents, shared names, wildcards,
airports without runways, orphans, flags written as words and a bad length.
All names and values are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from treeline.schemas import AIRPORTS, COUNTRIES, RUNWAYS
from treeline.sources.tables import Directory

COUNTRY_ROWS = [
    (1, "GR", "Greece"),
    (2, "BB", "Barbados"),
    (3, "BL", "Saint Barthélemy"),
    (4, "NA", "Namibia"),
    (5, "ZB", "Barren Land"),
    (6, "XA", "Twin"),
    (7, "XC", "Twin"),
]

AIRPORT_ROWS = [
    (10, "G1", "GR"),
    (11, "G2", "GR"),
    (12, "G3", "GR"),
    (20, "B1", "BB"),
    (30, "S1", "BL"),
    (40, "N1", "NA"),
    (60, "T1", "XA"),
    (70, "T2", "XC"),
    (90, "O1", "QQ"),
]

# (id, airport_ref, surface, le_ident, length_ft, lighted, le_displaced_threshold_ft)
RUNWAY_ROWS = [
    (100, 10, "ASP", "09", "8000", "1", "200"),
    (101, 10, "ASP", "H1", "60", "0", None),
    (102, 11, "asp", "H1", None, "false", None),
    (200, 20, "CON", "9", "11000", "1", None),
    (300, 30, None, None, "2100", None, None),
    (600, 60, "GRS", "09", "1500", "0", None),
    (700, 70, "GRS", "18", "12.5", "0", None),
    (999, 999, "ASP", "H1", "50", "0", None),
]


def edge_directory(spark: SparkSession) -> Directory:
    countries = spark.createDataFrame(
        [(i, code, name, "EU", None, None) for i, code, name in COUNTRY_ROWS], COUNTRIES.schema
    )
    airports = spark.createDataFrame(
        [
            (i, ident, "small_airport", f"Airport {ident}", 1, 2, None, "EU", iso, f"{iso}-1", None, "no",
             None, None, None, None, None, None)
            for i, ident, iso in AIRPORT_ROWS
        ],
        AIRPORTS.schema.simpleString().replace("decimal(18,6)", "int"),
    )
    airports = airports.selectExpr(
        *[f"CAST({c} AS decimal(18,6)) AS {c}" if c.endswith("_deg") else c for c in AIRPORTS.names]
    )
    runways = spark.createDataFrame(
        [
            (i, ref, f"A{ref}", length, "100", surface, lighted, "0", le, None, None, None, None, thr,
             None, None, None, None, None, None)
            for i, ref, surface, le, length, lighted, thr in RUNWAY_ROWS
        ],
        RUNWAYS.schema,
    )
    return Directory(countries, airports, runways)
