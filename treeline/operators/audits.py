"""Referential and key audits: orphans, childless parents and repeated ids.

Anti joins against a key set: the set side is reduced to distinct keys first
(partial aggregation before its shuffle), so only keys, never whole rows, cross
the network for the lookup side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeline.plans.sizing import broadcast_if_small, materialize

# Repeated ids broadcast for the full-row check when at most this many.
REPEATED_KEYS_BROADCAST_ROWS = 2_000_000


def orphan_airports(airports: DataFrame, countries: DataFrame) -> DataFrame:
    """(id, ident, iso_country) of airport rows whose code is NULL or matches no country."""
    codes = countries.select(F.col("code").alias("_code"))
    return airports.join(codes, airports["iso_country"] == codes["_code"], "left_anti").select(
        "id", "ident", "iso_country"
    )


def orphan_runways(runways: DataFrame, airports: DataFrame) -> DataFrame:
    """(id, airport_ref, airport_ident) of runway rows whose airport_ref matches no airport id."""
    ids = airports.select(F.col("id").alias("_airport_id")).distinct()
    return runways.join(ids, runways["airport_ref"] == ids["_airport_id"], "left_anti").select(
        "id", "airport_ref", "airport_ident"
    )


def countries_without_airports(countries: DataFrame, airports: DataFrame) -> DataFrame:
    """(id, code, name) of countries no airport refers to."""
    used = airports.select(F.col("iso_country").alias("_code")).distinct()
    return countries.join(used, countries["code"] == used["_code"], "left_anti").select("id", "code", "name")


def airports_without_runways(airports: DataFrame, runways: DataFrame) -> DataFrame:
    """(id) of each distinct non-null airport id that no runway refers to."""
    ids = airports.where(F.col("id").isNotNull()).select("id").distinct()
    refs = runways.select(F.col("airport_ref").alias("_ref")).distinct()
    return ids.join(refs, ids["id"] == refs["_ref"], "left_anti")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """(key, row_count) for non-null keys occurring in two or more rows."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") >= 2)
    )


def _duplicates(df: DataFrame, table: str) -> DataFrame:
    counts = materialize(repeated_keys(df, "id"))
    keys = broadcast_if_small(counts.select(F.col("id").alias("_dup_id")), REPEATED_KEYS_BROADCAST_ROWS)
    # Only rows of repeated ids are compared whole; the rest never leave their partition.
    rows = df.join(keys, df["id"] == keys["_dup_id"], "left_semi")
    distinct = rows.distinct().groupBy("id").agg(F.count(F.lit(1)).alias("distinct_rows"))
    return counts.join(distinct, "id").select(
        F.lit(table).alias("table_name"), "id", "row_count", "distinct_rows"
    )


def duplicate_id_audit(airports: DataFrame, runways: DataFrame) -> DataFrame:
    """(table_name, id, row_count, distinct_rows) for ids held by more than one row."""
    return _duplicates(airports, "airports").unionByName(_duplicates(runways, "runways"))
