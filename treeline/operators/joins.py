"""The directory's joins: countries to airports to runways.

Keys match exactly (case-sensitive); NULL, empty and unknown codes match nothing.
The country table is a small fixed dimension, which Spark broadcasts by the size of its
files, so the airport facts are joined where they are read, with no shuffle.  Airports to
runways is a fact-to-fact join on the airport id; Spark shuffles both sides on that
key (adaptive execution splits a hot airport's partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeline.schemas import AIRPORT_RENAMES, RUNWAY_RENAMES


def rename_airports(airports: DataFrame) -> DataFrame:
    """Prefix the airport columns whose names clash with country columns."""
    return airports.withColumnsRenamed(AIRPORT_RENAMES)


def rename_runways(runways: DataFrame) -> DataFrame:
    return runways.withColumnsRenamed(RUNWAY_RENAMES)


def countries_with_airports(countries: DataFrame, airports: DataFrame) -> DataFrame:
    """Inner join: one row per (country row, airport row) with code = iso_country.

    Countries without airports and airports of unknown countries drop out; repeated
    rows give repeated pairs.  Country columns first, then renamed airport columns.
    """
    a = rename_airports(airports)
    c = countries
    joined = c.join(a, c["code"] == a["iso_country"], "inner")
    return joined.select(*[c[x] for x in countries.columns], *[a[x] for x in a.columns])


def keep_unmatched_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on left_key = right_key, planned to survive a hot key.

    Written as an inner join (adaptive execution can split a skewed partition on
    either side of it) plus the left rows whose key has no match, found by an anti
    join against the right side's distinct keys (a hot key collapses to one row
    before it is shuffled).  A plain left outer join can only split the left side,
    so one airport holding a third of all runways would land in one task.
    Row for row the result equals the left outer join.
    """
    matched = left.join(right, left[left_key] == right[right_key], "inner")
    keys = right.select(F.col(right_key).alias("_right_key")).distinct()
    unmatched = left.join(keys, left[left_key] == keys["_right_key"], "left_anti")
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields]
    return matched.unionByName(unmatched.select("*", *nulls))


def airports_with_runways(countries: DataFrame, airports: DataFrame, runways: DataFrame) -> DataFrame:
    """Left join of country-airport pairs with runways on airport_id = airport_ref.

    Pairs without runways get one row with NULL runway columns; orphan runways do
    not appear; runway fields stay as scanned text.
    """
    pairs = countries_with_airports(countries, airports)
    return keep_unmatched_join(pairs, rename_runways(runways), "airport_id", "airport_ref")


def runways_with_country(countries: DataFrame, airports: DataFrame, runways: DataFrame) -> DataFrame:
    """Inner joins countries-airports-runways: every runway with its airport and country."""
    pairs = countries_with_airports(countries, airports)
    r = rename_runways(runways)
    return pairs.join(r, pairs["airport_id"] == r["airport_ref"], "inner")


def airport_country_names(countries: DataFrame, airports: DataFrame) -> DataFrame:
    """(airport id, country name) for every airport row with a known country, repeats kept."""
    c = countries.select("code", "name")
    a = airports.select(F.col("id").alias("airport_id"), "iso_country")
    return a.join(c, a["iso_country"] == c["code"], "inner").select("airport_id", "name")
