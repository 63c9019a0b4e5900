"""Make a directory on which no search fails: mend faulty values, set incomplete records aside.

A search fails on a matched country with an airport or runway that lacks a required field, or
with a runway integer that does not convert.  Incomplete records leave the tables; a value that does not
convert loses the spaces at its ends and becomes NULL if that is not enough.  Whatever changes is
written too, so a data team can follow and reverse it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeline.functions.convert import integer_fails
from treeline.operators import hierarchy
from treeline.operators.conform import missing_fields
from treeline.schemas import AIRPORT_REQUIRED, RUNWAY_INTEGER_FIELDS, RUNWAY_REQUIRED
from treeline.sources.tables import Directory, read_table, table_path

AIRPORTS_ASIDE = "airports_set_aside"
RUNWAYS_ASIDE = "runways_set_aside"
MENDED_VALUES = "mended_values"


def mended_value(field: str) -> Column:
    """The field as given if it converts, else without the spaces at its ends, else NULL."""
    trimmed = F.btrim(field, F.lit(" "))
    return F.when(~integer_fails(field), F.col(field)).when(~integer_fails(trimmed), trimmed)


def split_rows(rows: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """The distinct complete rows, and the distinct others with their ``missing_fields``."""
    judged = rows.distinct().withColumn("missing_fields", missing_fields(required))
    complete = F.size("missing_fields") == 0
    return judged.where(complete).drop("missing_fields"), judged.where(~complete)


def write_mended(d: Directory, folder: str) -> None:
    """Write the mended tables under a new ``folder``, with what was set aside and what was changed.

    ``mended_values`` has (runway_id, airport_ref, field, old_value, new_value) for each changed
    value of each distinct runway row.
    """

    def write(table: DataFrame, name: str) -> None:
        table.write.mode("errorifexists").parquet(table_path(folder, name))

    airports, airports_aside = split_rows(d.airports, AIRPORT_REQUIRED)
    runways, runways_aside = split_rows(d.runways, RUNWAY_REQUIRED)
    write(d.countries.distinct(), "countries")
    write(airports, "airports")
    write(airports_aside, AIRPORTS_ASIDE)
    write(runways_aside, RUNWAYS_ASIDE)
    mended = {f: mended_value(f) for f in RUNWAY_INTEGER_FIELDS}
    # Different rows can become equal by mending.
    write(runways.withColumns(mended).distinct(), "runways")
    values = [
        F.struct(F.lit(f).alias("field"), F.col(f).alias("old_value"), mended[f].alias("new_value"))
        for f in RUNWAY_INTEGER_FIELDS
    ]
    changes = runways.select(F.col("id").alias("runway_id"), "airport_ref", F.inline(F.array(*values)))
    write(changes.where(~F.col("old_value").eqNullSafe(F.col("new_value"))), MENDED_VALUES)


def mend_directory(d: Directory, folder: str) -> DataFrame:
    """Write the mended directory under a new ``folder``; one summary row per country.

    Columns: id, code, name, airport_count and runway_count of the mended trees (0 without
    airports), and the distinct records set aside.  A runway set aside counts for every country that has an
    airport of its reference, whether or not that airport was kept.
    """
    write_mended(d, folder)
    spark = d.countries.sparkSession
    new = Directory.read(spark, folder)
    trees = hierarchy.tree_counts(new.countries, new.airports, new.runways)

    def per_code(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(F.col("iso_country").alias("code")).agg(F.count(F.lit(1)).alias(name))

    airports = per_code(read_table(spark, folder, AIRPORTS_ASIDE), AIRPORTS_ASIDE)
    owners = d.airports.select("id", "iso_country").distinct().withColumnRenamed("id", "airport_id")
    lost = read_table(spark, folder, RUNWAYS_ASIDE)
    runways = per_code(lost.join(owners, lost["airport_ref"] == owners["airport_id"]), RUNWAYS_ASIDE)
    summary = (
        d.countries.select("id", "code", "name")
        .join(trees.select("id", "airport_count", "runway_count"), "id", "left")
        .join(airports, "code", "left")
        .join(runways, "code", "left")
    )
    counts = ("airport_count", "runway_count", AIRPORTS_ASIDE, RUNWAYS_ASIDE)
    return summary.select("id", "code", "name", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts])
