"""Start-up load of the directory from its CSV export lines.

The export is a set of files: ``countries.csv``, ``airports/batch-*.csv`` and
``runways/batch-*.csv``, given as a table of physical lines (path, line_no, line).
Each table's lines are parsed against its descriptor; kept records go to the
typed table and dropped lines, with their reason, to a quarantine table.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.schemas import DESCRIPTORS, Descriptor
from treeline.sources.export_lines import parse_lines, split_lines, typed_and_reason
from treeline.sources.tables import Directory

QUARANTINE = "quarantine"
TABLE_ORDER = ("countries", "airports", "runways")


def export_lines_of(csv_lines: DataFrame, table: str) -> DataFrame:
    """The lines of one table's export files; the path filter reaches the Parquet scan."""
    if table == "countries":
        return csv_lines.where(F.col("path") == F.lit("countries.csv"))
    return csv_lines.where(F.col("path").startswith(f"{table}/"))


def load_table(csv_lines: DataFrame, table: str, descriptor: Descriptor | None = None) -> DataFrame:
    """Typed records of one table, malformed lines and headers dropped."""
    return parse_lines(export_lines_of(csv_lines, table), descriptor or DESCRIPTORS[table])


def table_of_path(path: Column) -> Column:
    """Which table an export file belongs to; NULL for files of no table."""
    return (
        F.when(path == F.lit("countries.csv"), F.lit("countries"))
        .when(path.startswith("airports/"), F.lit("airports"))
        .when(path.startswith("runways/"), F.lit("runways"))
    )


LINE_COLUMNS = ("table_name", "path", "line_no", "line")


def _reason_by_table(descriptors: Mapping[str, Descriptor]):
    reason = None
    for t in TABLE_ORDER:
        _, table_reason = typed_and_reason(descriptors[t])
        is_table = F.col("table_name") == F.lit(t)
        reason = F.when(is_table, table_reason) if reason is None else reason.when(is_table, table_reason)
    return reason


def _split_export(csv_lines: DataFrame) -> DataFrame:
    lines = csv_lines.select(table_of_path(F.col("path")).alias("table_name"), "path", "line_no", "line").where(
        F.col("table_name").isNotNull()
    )
    return split_lines(lines, "line", list(LINE_COLUMNS))


def malformed_records(csv_lines: DataFrame, descriptors: Mapping[str, Descriptor] | None = None) -> DataFrame:
    """(table_name, path, line_no, line, reason) of every line a table load drops.

    One pass over the lines: each line is split once and judged by the rules of its
    file's table (field count and types of that table's descriptor).
    """
    reason = _reason_by_table(descriptors or DESCRIPTORS)
    dropped = F.struct(*[F.col(c).alias(c) for c in LINE_COLUMNS], reason.alias("reason"))
    return _split_export(csv_lines).select(F.inline(F.when(reason.isNotNull(), F.array(dropped))))


def _descriptors(descriptors: Mapping[str, Descriptor | str] | None) -> dict[str, Descriptor]:
    out = dict(DESCRIPTORS)
    for name, d in (descriptors or {}).items():
        out[name] = d if isinstance(d, Descriptor) else Descriptor.from_json(d, name)
    return out


def write_tables(csv_lines: DataFrame, folder: str, descriptors: Mapping[str, Descriptor] | None = None) -> None:
    """Write the three typed tables under a new ``folder``, one folder a table."""
    # Each table reads its own files' lines only, so no copy of the export is staged.
    for t in TABLE_ORDER:
        load_table(csv_lines, t, (descriptors or DESCRIPTORS)[t]).write.mode("errorifexists").parquet(os.path.join(folder, t))


def read_tables(spark: SparkSession, folder: str) -> Directory:
    """The tables written by :func:`write_tables`, with their declared schemas, so that an empty one reads too."""
    return Directory(*[spark.read.schema(DESCRIPTORS[t].schema).parquet(os.path.join(folder, t)) for t in TABLE_ORDER])


def load_directory(
    spark: SparkSession,
    csv_lines: DataFrame,
    folder: str,
    descriptors: Mapping[str, Descriptor | str] | None = None,
) -> DataFrame:
    """Write the three typed tables and the quarantine under a new ``folder``; return a summary.

    Descriptors may be given as :class:`Descriptor` objects or as JSON text; one that
    names an unknown type fails before anything is read.  The summary has one row
    per table: (table_name, kept_rows, dropped_lines), counted from what was written.
    """
    ds = _descriptors(descriptors)
    write_tables(csv_lines, folder, ds)
    malformed_records(csv_lines, ds).write.mode("errorifexists").parquet(os.path.join(folder, QUARANTINE))
    return load_summary(spark, folder, ds)


QUARANTINE_SCHEMA = "table_name string, path string, line_no bigint, line string, reason string"


def load_summary(
    spark: SparkSession, folder: str, descriptors: Mapping[str, Descriptor] | None = None
) -> DataFrame:
    """(table_name, kept_rows, dropped_lines) from the tables written by :func:`load_directory`.

    Tables are read with their declared schemas, so an empty one counts 0.
    """
    descriptors = descriptors or DESCRIPTORS
    kept = None
    for t in TABLE_ORDER:
        table = spark.read.schema(descriptors[t].schema).parquet(os.path.join(folder, t))
        part = table.select(F.lit(t).alias("table_name"))
        kept = part if kept is None else kept.unionByName(part)
    kept_counts = kept.groupBy("table_name").agg(F.count(F.lit(1)).alias("kept_rows"))
    dropped = (
        spark.read.schema(QUARANTINE_SCHEMA)
        .parquet(os.path.join(folder, QUARANTINE))
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("dropped_lines"))
    )
    names = spark.createDataFrame([(t,) for t in TABLE_ORDER], "table_name string")
    return (
        names.join(kept_counts, "table_name", "left")
        .join(dropped, "table_name", "left")
        .select(
            "table_name",
            F.coalesce(F.col("kept_rows"), F.lit(0)).cast("bigint").alias("kept_rows"),
            F.coalesce(F.col("dropped_lines"), F.lit(0)).cast("bigint").alias("dropped_lines"),
        )
    )
