"""Exactly-once batch outputs for ``foreachBatch`` without deleting anything.

Each micro-batch writes into ``<folder>/batch=<id>/attempt=<uuid>``, a folder that
did not exist before, and is recorded as finished only after that write has returned.
Readers use recorded attempts alone, one per batch.  So an attempt that was stopped
half-way counts for nothing, and a batch that ran twice counts once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"
ATTEMPT = "attempt"


# One row for each finished write; Spark's readers skip folders with such a name.
FINISHED = "_finished"


def attempt_path(folder: str, batch_id: int, attempt: str) -> str:
    return f"{folder}/{BATCH}={batch_id}/{ATTEMPT}={attempt}"


def new_attempt() -> str:
    return uuid.uuid4().hex


def write_attempt(df: DataFrame, folder: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` into a new attempt folder, and record it once that is done."""
    attempt = new_attempt()
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(attempt_path(folder, batch_id, attempt))
    done = df.sparkSession.createDataFrame([(batch_id, attempt)], f"{BATCH} bigint, {ATTEMPT} string")
    done.coalesce(1).write.mode("append").parquet(f"{folder}/{FINISHED}")


def batch_writer(folder: str, partition_by: tuple[str, ...] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch to ``folder`` once per attempt."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_attempt(df, folder, batch_id, partition_by)

    return write


def _finished(spark: SparkSession, folder: str) -> DataFrame:
    """(batch, attempt): one finished attempt of each batch."""
    schema = f"{BATCH} bigint, {ATTEMPT} string"
    try:
        done = spark.read.schema(schema).parquet(f"{folder}/{FINISHED}")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return done.groupBy(BATCH).agg(F.min(ATTEMPT).alias(ATTEMPT))


def read_committed(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Rows of ``folder`` written by :func:`batch_writer`, one finished attempt per batch, plus ``batch``."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType()), T.StructField(ATTEMPT, T.StringType())])
    try:
        rows = spark.read.schema(full).parquet(folder)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).withColumn(BATCH, F.lit(None).cast("bigint"))
    return rows.join(_finished(spark, folder), [BATCH, ATTEMPT], "left_semi").select(*schema.names, BATCH)


def latest_by_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Current table from an update-mode changelog: per key, the row of its last batch."""
    values = [c for c in changes.columns if c not in keys and c != BATCH]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


SNAPSHOTS = "_snapshots"


def _snapshot_rows(spark: SparkSession, folder: str, schema: T.StructType) -> tuple[DataFrame | None, int | None]:
    """Rows of the newest finished snapshot of a changelog folder and the last batch it covers."""
    snapshots = f"{folder}/{SNAPSHOTS}"
    newest = _finished(spark, snapshots).agg(F.max(BATCH)).first()[0]
    if newest is None:
        return None, None
    return read_committed(spark, snapshots, schema).where(F.col(BATCH) == F.lit(newest)), newest


def read_current(spark: SparkSession, folder: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Current table of a changelog folder: the newest snapshot plus the batches after it.

    Batch folders are partitions, so only batches newer than the snapshot are read.
    """
    changes = read_committed(spark, folder, schema)
    base, upto = _snapshot_rows(spark, folder, schema)
    if base is not None:
        changes = changes.where(F.col(BATCH) > F.lit(upto)).unionByName(base)
    return latest_by_key(changes, keys)


def write_snapshot(spark: SparkSession, folder: str, schema: T.StructType, keys: list[str]) -> None:
    """Write the current table of a changelog folder as a new snapshot, if batches were added.

    The snapshot is an attempt of its own, numbered by the last batch it covers; older
    snapshots and batch folders are left as they are.
    """
    changes = read_committed(spark, folder, schema)
    last = changes.agg(F.max(BATCH)).first()[0]
    _, upto = _snapshot_rows(spark, folder, schema)
    if last is None or (upto is not None and last <= upto):
        return
    current = read_current(spark, folder, schema, keys)
    write_attempt(current, f"{folder}/{SNAPSHOTS}", last)


def stream_parquet(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming scan of the Parquet files of a table stored as one file or as a folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parent, name = path.rstrip("/").rsplit("/", 1)
    files = spark.read.parquet(path).inputFiles()
    if any(f.rstrip("/").endswith("/" + name) for f in files):
        # The table is one file: stream its folder, restricted to that file name.
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)
