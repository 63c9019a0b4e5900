"""Country trees: each country with its airports, each airport with its runways.

A tree's elements are distinct rows: one airport element per distinct airport row
of the country, one runway element per distinct runway row referring to that
airport's id.  An airport without runways holds an empty list.

Nesting is done bottom-up: runways are collected per airport *before* the join
to airports, so an airport without runways gets an empty list (not one all-NULL
element), and only one row per airport crosses the network for the next level.

The nested form puts a whole country in one row, so its size grows with the
largest country.  Counts (:func:`tree_counts`) and flat listings
(:func:`tree_listing`) are therefore computed straight from the flat joins, with
the same element semantics, and never build the nested rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeline.functions.interchange import encode_row
from treeline.operators.conform import airport_fails, runway_fails, typed_runway_columns
from treeline.operators.joins import keep_unmatched_join, rename_airports
from treeline.schemas import AIRPORT_COLUMNS, COUNTRY_COLUMNS, RUNWAYS

LISTING_COLUMNS = [
    "country_name",
    "country_code",
    "airport_id",
    "ident",
    "airport_name",
    "type",
    "runway_id",
    "le_ident",
    "surface",
    "length_ft",
    "width_ft",
    "lighted",
    "closed",
]


def tree_members(
    countries: DataFrame, airports: DataFrame, runways: DataFrame, selective: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(countries, airport elements, runway elements) of the trees of ``countries``.

    Airports are restricted to the given countries' codes (countries are a small
    dimension, which Spark broadcasts).  For a ``selective`` request (a
    search), runways are also restricted to the kept airports by a semi join, before
    anything is deduplicated or typed, so a narrow search does not aggregate every
    runway; Spark picks the join by the sizes it meets.  Runways are dealt out by
    airport and id for the comparison of whole rows, which spreads a busy airport.
    """
    codes = countries.select(F.col("code").alias("_code"))
    a = airports.join(codes, airports["iso_country"] == codes["_code"], "left_semi")
    r = runways
    if selective:
        ids = a.select(F.col("id").alias("_aid"))
        r = r.join(ids, r["airport_ref"] == ids["_aid"], "left_semi")
    return countries, a.distinct(), r.repartition("airport_ref", "id").distinct()


def _runway_lists(r: DataFrame, as_json: bool) -> DataFrame:
    """(airport_ref, runways, runway_bad) per airport id, from distinct runway rows."""
    if as_json:
        element = encode_row(F.col("id").alias("runway_id"), *[F.col(x) for x in RUNWAYS.names[1:]])
        cols = [element.alias("runway"), "airport_ref", runway_fails().alias("bad")]
        return r.select(*cols).groupBy("airport_ref").agg(
            F.collect_list("runway").alias("runways"), F.max("bad").alias("runway_bad")
        )
    typed = r.select(F.struct(*typed_runway_columns()).alias("runway"), "airport_ref", runway_fails().alias("bad"))
    return typed.groupBy("airport_ref").agg(
        F.sort_array(F.collect_list("runway")).alias("runways"), F.max("bad").alias("runway_bad")
    )


def airport_elements(
    countries: DataFrame,
    airports: DataFrame,
    runways: DataFrame,
    as_json: bool = False,
    selective: bool = False,
) -> DataFrame:
    """(iso_country, airport, bad): one row per airport element, its runways nested.

    ``airport`` is a struct of the 18 renamed airport fields and ``runways`` (typed,
    sorted by runway id; empty when there are none), or with ``as_json`` a JSON
    string whose ``runways`` are JSON strings of the fields as scanned, ``["{}"]``
    when there are none.  ``bad`` marks elements a strict search rejects.
    """
    return elements_of(tree_members(countries, airports, runways, selective), as_json)


def elements_of(members: tuple[DataFrame, DataFrame, DataFrame], as_json: bool = False) -> DataFrame:
    """:func:`airport_elements` from members already built by :func:`tree_members`."""
    _, a, r = members
    lists = _runway_lists(r, as_json)
    a = rename_airports(a.withColumn("airport_bad", airport_fails()))
    joined = a.join(lists, a["airport_id"] == lists["airport_ref"], "left")
    if as_json:
        runway_list = F.coalesce(F.col("runways"), F.array(F.lit("{}")))
        airport = encode_row(*[F.col(x) for x in AIRPORT_COLUMNS], runway_list.alias("runways"))
    else:
        empty = F.array().cast(lists.schema["runways"].dataType)
        airport = F.struct(*[F.col(x) for x in AIRPORT_COLUMNS], F.coalesce(F.col("runways"), empty).alias("runways"))
    bad = F.col("airport_bad") | F.coalesce(F.col("runway_bad"), F.lit(False))
    return joined.select(F.col("iso_country"), airport.alias("airport"), bad.alias("bad"))


def country_trees(
    countries: DataFrame,
    airports: DataFrame,
    runways: DataFrame,
    as_json: bool = False,
    selective: bool = False,
) -> DataFrame:
    """One row per country with airports: the six country columns and ``airports``.

    ``airports`` is array<struct<18 renamed airport fields, runways array<typed runway>>>,
    sorted by airport id, runways sorted by runway id.  With ``as_json`` the
    airports are JSON strings holding their runways as JSON strings with the
    fields as scanned, and an airport without runways holds ``["{}"]``.  Values
    that do not convert are NULL; a strict search checks them beforehand.
    """
    return trees_of(tree_members(countries, airports, runways, selective), as_json)


def trees_of(members: tuple[DataFrame, DataFrame, DataFrame], as_json: bool = False) -> DataFrame:
    """:func:`country_trees` from members already built by :func:`tree_members`."""
    countries = members[0]
    elements = elements_of(members, as_json)
    per_country = elements.groupBy("iso_country").agg(F.sort_array(F.collect_list("airport")).alias("airports"))
    cb = countries
    trees = cb.join(per_country, cb["code"] == per_country["iso_country"], "inner")
    return trees.select(*[cb[x] for x in COUNTRY_COLUMNS], "airports")


def trees_by_airport(countries: DataFrame, airports: DataFrame, runways: DataFrame) -> DataFrame:
    """The rows of :func:`country_trees` cut into one per airport element, so that no row holds a whole country.

    Each row repeats the columns of its country and has a single element in ``airports``.
    """
    elements = airport_elements(countries, airports, runways)
    trees = countries.join(elements, countries["code"] == elements["iso_country"], "inner")
    return trees.select(*[countries[x] for x in COUNTRY_COLUMNS], F.array("airport").alias("airports"))


def tree_counts(countries: DataFrame, airports: DataFrame, runways: DataFrame, selective: bool = False) -> DataFrame:
    """(id, code, name, airport_count, runway_count, airport_faults, runway_faults) per country with airports.

    Same elements as :func:`country_trees`, counted without nesting: airport
    elements per (id, code), runway elements per airport id, multiplied out.
    The faults are the elements of each kind that a strict search rejects.
    """
    return counts_of(tree_members(countries, airports, runways, selective))


def counts_of(members: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """:func:`tree_counts` from members already built by :func:`tree_members`."""
    c, a, r = members
    a_stats = a.groupBy("id", "iso_country").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(airport_fails(), 1).otherwise(0)).alias("a_bad"),
    )
    r_stats = r.groupBy("airport_ref").agg(
        F.count(F.lit(1)).alias("n_runways"),
        F.sum(F.when(runway_fails(), 1).otherwise(0)).alias("r_bad"),
    )
    joined = a_stats.join(r_stats, a_stats["id"] == r_stats["airport_ref"], "left")
    per_code = joined.groupBy("iso_country").agg(
        F.sum("n_rows").cast("bigint").alias("airport_count"),
        F.sum(F.col("n_rows") * F.coalesce(F.col("n_runways"), F.lit(0))).cast("bigint").alias("runway_count"),
        F.sum("a_bad").cast("bigint").alias("airport_faults"),
        F.sum(F.col("n_rows") * F.coalesce(F.col("r_bad"), F.lit(0))).cast("bigint").alias("runway_faults"),
    )
    cb = c.select("id", "code", "name")
    return cb.join(per_code, cb["code"] == per_code["iso_country"], "inner").select(
        "id", "code", "name", "airport_count", "runway_count", "airport_faults", "runway_faults"
    )


def tree_listing(countries: DataFrame, airports: DataFrame, runways: DataFrame, selective: bool = False) -> DataFrame:
    """Flat rows of the trees: one per runway element, plus one per airport without runways.

    Runway columns come from the typed runway and are NULL on an airport's own row.
    Also returns a ``bad`` column marking elements a strict search rejects.
    """
    return listing_of(tree_members(countries, airports, runways, selective))


def listing_of(members: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """:func:`tree_listing` from members already built by :func:`tree_members`."""
    c, a, r = members
    cb = c.select(F.col("code").alias("country_code"), F.col("name").alias("country_name"))
    a = a.select(
        F.col("id").alias("airport_id"),
        "ident",
        F.col("name").alias("airport_name"),
        "type",
        "iso_country",
        airport_fails().alias("airport_bad"),
    )
    a = a.join(cb, a["iso_country"] == cb["country_code"], "inner")
    typed = r.select(*typed_runway_columns(), runway_fails().alias("runway_bad"))
    joined = keep_unmatched_join(a, typed, "airport_id", "airport_ref")
    bad = F.col("airport_bad") | F.coalesce(F.col("runway_bad"), F.lit(False))
    return joined.select(*LISTING_COLUMNS, bad.alias("bad"))


def flatten_trees(trees: DataFrame) -> DataFrame:
    """Listing rows from nested trees; the inverse of nesting (every element once)."""
    a = trees.select(
        F.col("name").alias("country_name"), F.col("code").alias("country_code"), F.explode("airports").alias("a")
    )
    r = a.select("*", F.explode_outer("a.runways").alias("r"))
    return r.select(
        "country_name",
        "country_code",
        F.col("a.airport_id").alias("airport_id"),
        F.col("a.ident").alias("ident"),
        F.col("a.airport_name").alias("airport_name"),
        F.col("a.type").alias("type"),
        *[F.col(f"r.{x}").alias(x) for x in LISTING_COLUMNS[6:]],
    )


def nested_counts(trees: DataFrame) -> DataFrame:
    """(id, code, name, airport_count, runway_count) read off nested trees."""
    runway_total = F.aggregate(F.col("airports"), F.lit(0).cast("bigint"), lambda acc, a: acc + F.size(a["runways"]))
    return trees.select(
        "id",
        "code",
        "name",
        F.size("airports").cast("bigint").alias("airport_count"),
        runway_total.alias("runway_count"),
    )
