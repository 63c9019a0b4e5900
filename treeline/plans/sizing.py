"""Broadcast a join side only when its size is checked to be small.

The country table is a fixed-size dimension (a few hundred rows), so joining it to
the airport facts by broadcast avoids shuffling the facts at all.  The bound is
still checked, on the rows themselves, before a broadcast hint is given; beyond
the bound the plan is left to Spark, which then chooses a shuffle join (and with
adaptive execution may still broadcast from runtime statistics).

Derived sides (repeated-key sets, matched airport ids, per-country counts) are
first written once to the shared checkpoint folder (:func:`materialize`), so the
size check and the join read the same rows, and a lost executor never forces
their inputs to be recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeline.plans.workspace import new_folder

# Rows a dimension side may hold to be broadcast by hint.
DEFAULT_BROADCAST_ROWS = 100_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    Used for derived tables (key sets, per-country counts) that are both
    size-checked and joined: the check and the join then read the same written
    copy instead of computing it twice, the plan's lineage is cut, and a lost
    executor never forces the inputs to be recomputed.  Each call writes a new
    folder.
    """
    spark = df.sparkSession
    path = new_folder(spark, "materialized")
    df.write.mode("errorifexists").parquet(path)
    # Read with the known schema: an empty result needs no file to infer it from.
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, derived: bool = False) -> DataFrame:
    """``broadcast(df)`` when its row count is within ``max_rows``, else ``df`` unchanged.

    With ``derived`` the rows are first materialized (see :func:`materialize`), for
    inputs that are the result of a join or an aggregation rather than a scan; the
    row count of the written table is then read from its file footers.
    """
    if derived:
        df = materialize(df)
    return F.broadcast(df) if df.count() <= max_rows else df
