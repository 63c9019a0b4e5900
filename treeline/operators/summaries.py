"""Counts, rankings and histograms over the directory.

Every count is aggregated where the rows are read (partial aggregation before the
shuffle), and facts are reduced to their key before they meet another table, so a
hot key (one country, one identifier such as ``H1``) collapses to one row per
partition instead of crossing the network row by row.  Top-k and bottom-k keep the
``limit`` next to the ``orderBy`` so Spark plans a ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeline.operators.joins import airport_country_names

# Items a frequency sketch tracks; its error is at most about 3.5 / this share of all rows.
SKETCH_ITEMS = 65536


def airport_count_per_country(countries: DataFrame, airports: DataFrame) -> DataFrame:
    """(name, airport_count): (country, airport) row pairs per country name.

    Countries sharing a name are merged; repeated rows count each time; names
    without airports are absent; an airport without an id counts 0.  Airports are first counted per country code, so
    only one row per code and partition is shuffled.
    """
    per_code = (
        airports.where(F.col("iso_country").isNotNull())
        .groupBy("iso_country")
        .agg(F.count("id").alias("n"))
    )
    c = countries.select("code", "name")
    joined = per_code.join(c, per_code["iso_country"] == c["code"], "inner")
    return joined.groupBy("name").agg(F.sum("n").cast("bigint").alias("airport_count"))


def top_counts(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k rows of (name, airport_count) with the largest counts; ties by name ascending."""
    return counts.orderBy(F.desc("airport_count"), F.asc_nulls_last("name")).limit(k)


def bottom_counts(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k rows of (name, airport_count) with the smallest counts; ties by name ascending."""
    return counts.orderBy(F.asc("airport_count"), F.asc_nulls_last("name")).limit(k)


def most_airports(countries: DataFrame, airports: DataFrame, k: int = 10) -> DataFrame:
    """The k names with the most airports; ties by name ascending."""
    return top_counts(airport_count_per_country(countries, airports), k)


def fewest_airports(countries: DataFrame, airports: DataFrame, k: int = 10) -> DataFrame:
    """The k names with the fewest airports, among names with at least one; ties by name."""
    return bottom_counts(airport_count_per_country(countries, airports), k)


def surface_counts(countries: DataFrame, airports: DataFrame, runways: DataFrame) -> DataFrame:
    """(name, surface, surface_type_count): joined runways with a known surface per country name.

    Surfaces are compared exactly.  Runways are first counted per (airport, surface)
    so a busy airport sends one row per surface to the join, then the counts are
    multiplied out over the airport's (country, airport) pairs.
    """
    per_airport = (
        runways.where(F.col("surface").isNotNull())
        .groupBy("airport_ref", "surface")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    owners = airport_country_names(countries, airports)
    joined = per_airport.join(owners, per_airport["airport_ref"] == owners["airport_id"], "inner")
    return joined.groupBy("name", "surface").agg(F.sum("n").cast("bigint").alias("surface_type_count"))


def _sorted_pairs(counts: DataFrame) -> DataFrame:
    pair = F.struct(F.col("surface").alias("surface"), F.col("surface_type_count").alias("count"))
    return counts.groupBy("name").agg(F.sort_array(F.collect_list(pair)).alias("surface_with_count"))


def surface_histogram(countries: DataFrame, airports: DataFrame, runways: DataFrame) -> DataFrame:
    """(name, surface_with_count): one row per country name, (surface, count) pairs by surface.

    A country's list holds one pair per distinct surface it has, so its size is
    bounded by the number of surface codes, not by the number of runways.
    """
    return _sorted_pairs(surface_counts(countries, airports, runways))


def to_count_maps(pairs: Column) -> Column:
    """array<struct<surface,count>> as a list of single-entry maps {surface: count}."""
    return F.transform(pairs, lambda p: F.create_map(p["surface"], p["count"]))


def flatten_count_maps(maps: Column) -> Column:
    """A list of maps {surface: count}, in any order, as (surface, count) pairs sorted by surface."""
    entries = F.flatten(F.transform(maps, F.map_entries))
    pairs = F.transform(entries, lambda e: F.struct(e["key"].alias("surface"), e["value"].alias("count")))
    return F.sort_array(pairs)


def surface_histogram_maps(countries: DataFrame, airports: DataFrame, runways: DataFrame) -> DataFrame:
    """(name, surface_with_count array<map<string,bigint>>): the histogram as one-entry maps."""
    hist = surface_histogram(countries, airports, runways)
    return hist.select("name", to_count_maps(F.col("surface_with_count")).alias("surface_with_count"))


def flatten_surface_maps(maps: DataFrame) -> DataFrame:
    """(name, surface_with_count pairs) from rows of :func:`surface_histogram_maps`."""
    return maps.select("name", flatten_count_maps(F.col("surface_with_count")).alias("surface_with_count"))


def ident_frequency(runways: DataFrame) -> DataFrame:
    """(le_ident, ident_count) over all runways, no join; the NULL group counts 0."""
    return runways.groupBy("le_ident").agg(F.count("le_ident").alias("ident_count"))


def common_idents(runways: DataFrame, k: int = 10) -> DataFrame:
    """The k identifiers with the largest counts; ties by identifier ascending, NULL last."""
    return ident_frequency(runways).orderBy(F.desc("ident_count"), F.asc_nulls_last("le_ident")).limit(k)


def approx_top_k(values: DataFrame, column: str, k: int, items: int = SKETCH_ITEMS) -> DataFrame:
    """(column, estimate) for the k most frequent non-null values, from a frequent-items sketch.

    Each partition keeps a sketch of at most ``items`` entries; sketches are merged,
    so memory is bounded whatever the number of rows or distinct values.
    """
    sketch = values.where(F.col(column).isNotNull()).agg(
        F.call_function("approx_top_k", F.col(column), F.lit(k), F.lit(items)).alias("top")
    )
    return sketch.select(F.inline("top")).select(
        F.col("item").alias(column), F.col("count").cast("double").alias("estimate")
    )


def approx_common_idents(runways: DataFrame, k: int = 10, items: int = SKETCH_ITEMS) -> DataFrame:
    """Estimated k commonest non-null runway identifiers, in bounded memory."""
    top = approx_top_k(runways.select("le_ident"), "le_ident", k, items)
    return top.withColumnRenamed("estimate", "ident_count")


def approx_most_airports(countries: DataFrame, airports: DataFrame, k: int = 10,
                         items: int = SKETCH_ITEMS) -> DataFrame:
    """Estimated k country names with the most airports, in bounded memory."""
    names = airport_country_names(countries, airports)
    top = approx_top_k(names.select("name"), "name", k, items)
    return top.withColumnRenamed("estimate", "airport_count")
