"""The directory report: four sections as one long table.

Sections: ``most_airports`` and ``fewest_airports`` (the k country names with the
most and the fewest airports), ``surfaces`` (runways per country name and surface)
and ``common_idents`` (the k commonest runway identifiers).  All four are one lazy
plan; the first two read the same per-country counts, and Spark reuses that
exchange instead of computing it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treeline.operators import summaries

REPORT_COLUMNS = ["section", "pos", "label", "surface", "n"]


def _ranked(top: DataFrame, section: str, label: str, count: str, descending: bool) -> DataFrame:
    order_n = F.desc("n") if descending else F.asc("n")
    # ``top`` already holds at most k rows, so this window runs over k rows only.
    ranks = Window.orderBy(order_n, F.asc_nulls_last("label"))
    return top.select(
        F.lit(section).alias("section"),
        F.col(label).alias("label"),
        F.lit(None).cast("string").alias("surface"),
        F.col(count).cast("bigint").alias("n"),
    ).withColumn("pos", F.row_number().over(ranks)).select(*REPORT_COLUMNS)


def report(countries: DataFrame, airports: DataFrame, runways: DataFrame, k: int = 10) -> DataFrame:
    """(section, pos, label, surface, n) for the four report sections."""
    counts = summaries.airport_count_per_country(countries, airports)
    most = summaries.top_counts(counts, k)
    fewest = summaries.bottom_counts(counts, k)
    idents = summaries.common_idents(runways, k)
    surfaces = summaries.surface_counts(countries, airports, runways).select(
        F.lit("surfaces").alias("section"),
        F.lit(None).cast("int").alias("pos"),
        F.col("name").alias("label"),
        F.col("surface"),
        F.col("surface_type_count").alias("n"),
    )
    return (
        _ranked(most, "most_airports", "name", "airport_count", True)
        .unionByName(_ranked(fewest, "fewest_airports", "name", "airport_count", False))
        .unionByName(surfaces)
        .unionByName(_ranked(idents, "common_idents", "le_ident", "ident_count", True))
    )
