"""Restartable streaming jobs over the directory.

Every job keeps its progress (and its aggregation state) in a checkpoint folder
and writes through :func:`treeline.streaming.sinks.batch_writer`, so stopping and
restarting at any point neither loses nor repeats a row.  Running functions use
``availableNow``: they process what is there, stop, and can be started again
later with the same folders to pick up new input.

* airport counts per country name and runway identifier frequencies are
  streaming aggregations in update mode: each batch writes the groups it changed,
  and the current table is the last value of each group; after each run the
  current table is written as a snapshot, so readers only combine the newest
  snapshot with the batches after it;
* airport export lines are parsed line by line, kept rows and quarantined lines
  written by the same batch;
* search requests are answered against per-country tree counts, written afresh
  before each run.  Copies of a request share its arrival time, so a batch is only
  compared with the earlier answers of the days it holds, however late they come.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.functions.convert import utc_date
from treeline.operators import hierarchy, search, summaries
from treeline.plans.load import export_lines_of
from treeline.plans.sizing import materialize
from treeline.schemas import AIRPORTS, Descriptor
from treeline.sources.export_lines import classify_lines
from treeline.streaming.sinks import batch_writer, read_committed, read_current, write_snapshot

ANSWERS_SCHEMA = (
    "request_id bigint, status string, country_count bigint, airport_count bigint, runway_count bigint, day string"
)


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming job keeps its checkpoint and writes its outputs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    def output(self, name: str) -> str:
        return os.path.join(self.root, name)


def _run(stream: DataFrame, folders: StreamFolders, output_mode: str, write) -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write)
        .option("checkpointLocation", folders.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- airport counts per country name ----------------------------------------

def airport_counts_stream(airport_rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Streaming (name, airport_count) over airport rows; countries is a fixed table."""
    c = countries.select("code", "name")
    a = airport_rows.select("iso_country").where(F.col("iso_country").isNotNull())
    return a.join(c, a["iso_country"] == c["code"], "inner").groupBy("name").agg(
        F.count(F.lit(1)).alias("airport_count")
    )


AIRPORT_COUNTS_SCHEMA = "name string, airport_count bigint"
IDENT_FREQUENCY_SCHEMA = "le_ident string, ident_count bigint"


def run_airport_counts(airport_rows: DataFrame, countries: DataFrame, folders: StreamFolders) -> None:
    """Run the stream over what has arrived, then snapshot the counts table."""
    out = folders.output("airport_counts")
    _run(airport_counts_stream(airport_rows, countries), folders, "update", batch_writer(out))
    spark = airport_rows.sparkSession
    write_snapshot(spark, out, _schema(spark, AIRPORT_COUNTS_SCHEMA), ["name"])


def read_airport_counts(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return read_current(spark, folders.output("airport_counts"), _schema(spark, AIRPORT_COUNTS_SCHEMA), ["name"])


# --- runway identifier frequencies ---------------------------------------------

def run_ident_frequency(runway_rows: DataFrame, folders: StreamFolders) -> None:
    """Run the stream over what has arrived, then snapshot the frequency table."""
    out = folders.output("ident_frequency")
    stream = summaries.ident_frequency(runway_rows.select("le_ident"))
    _run(stream, folders, "update", batch_writer(out))
    spark = runway_rows.sparkSession
    write_snapshot(spark, out, _schema(spark, IDENT_FREQUENCY_SCHEMA), ["le_ident"])


def read_ident_frequency(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return read_current(spark, folders.output("ident_frequency"), _schema(spark, IDENT_FREQUENCY_SCHEMA), ["le_ident"])


# --- airport export lines -------------------------------------------------------

def run_load_airports(lines: DataFrame, folders: StreamFolders, descriptor: Descriptor = AIRPORTS) -> None:
    """Parse streamed export lines; append kept rows and quarantined lines per batch."""
    source = export_lines_of(lines, "airports").select("path", "line_no", "line")
    classified = classify_lines(source, descriptor)
    kept_out = batch_writer(folders.output("airports"))
    dropped_out = batch_writer(folders.output("quarantine"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            kept_out(batch.where(F.col("reason").isNull()).select(*descriptor.names), batch_id)
            dropped_out(
                batch.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason"), batch_id
            )
        finally:
            batch.unpersist()

    _run(classified, folders, "append", write)


def read_loaded_airports(spark: SparkSession, folders: StreamFolders, descriptor: Descriptor = AIRPORTS) -> DataFrame:
    return read_committed(spark, folders.output("airports"), descriptor.schema).drop("batch")


def read_quarantine(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    schema = _schema(spark, "path string, line_no bigint, line string, reason string")
    return read_committed(spark, folders.output("quarantine"), schema).drop("batch")


# --- search requests -------------------------------------------------------------

def run_search_requests(
    spark: SparkSession,
    requests: DataFrame,
    countries: DataFrame,
    airports: DataFrame,
    runways: DataFrame,
    folders: StreamFolders,
) -> None:
    """Answer streamed search requests; repeated request rows are dropped across batches."""
    stats = materialize(hierarchy.tree_counts(countries, airports, runways))
    index = search.country_index(stats)
    folder, schema = folders.output("answers"), _schema(spark, ANSWERS_SCHEMA)
    out = batch_writer(folder, partition_by=("day",))
    day = F.coalesce(utc_date(F.col("received_at")).cast("string"), F.lit("unknown"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("day", day).dropDuplicates(["request_id"]).persist()
        try:
            days = [row["day"] for row in batch.select("day").distinct().collect()]
            earlier = read_committed(spark, folder, schema).where(
                (F.col("batch") < batch_id) & F.col("day").isin(days)
            )
            new = batch.join(earlier.select("request_id"), "request_id", "left_anti")
            answers = search.answer_requests(new, stats, index)
            out(answers.join(batch.select("request_id", "day"), "request_id").select(*schema.names), batch_id)
        finally:
            batch.unpersist()

    _run(requests.select("request_id", "received_at", "criteria", "search_by"), folders, "append", write)


def read_search_answers(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return read_committed(spark, folders.output("answers"), _schema(spark, ANSWERS_SCHEMA)).drop("batch", "day")


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema
