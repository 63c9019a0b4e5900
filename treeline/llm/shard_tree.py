"""Shards by a hierarchical weighted hash tree.

Shards sit in racks and racks in regions.  A row descends from the root: at each level
every child draws a number from the row's id and the child's name, weighted by the
shards below it, and the highest draw wins.  A draw depends on nothing else, so a
changed weight moves rows only into or out of that subtree.  A new shard that opens a
region of its own takes rows only into itself.

Rows are placed by column expressions alone.  The gapless slot numbers come from
counts of blocks of rows, so no shard is ever numbered in one task.

Defined results: a null text has size 1; a null id is drawn like any other value;
repeated rows share a shard and get slots of their own; other columns are ignored; an
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treeline.plans.sizing import materialize

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2
ROWS_PER_BLOCK = 50_000


def topology(n_shards: int) -> dict[int, dict[int, list[int]]]:
    """Region to rack to shards, filled in order."""
    tree: dict[int, dict[int, list[int]]] = {}
    for shard in range(n_shards):
        rack = shard // SHARDS_PER_RACK
        tree.setdefault(rack // RACKS_PER_REGION, {}).setdefault(rack, []).append(shard)
    return tree


def _winner(key: Column, level: str, weights: dict[int, int]) -> Column:
    """The child with the highest weighted draw for ``key``."""

    def draw(child: int, weight: int) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{level} {child}"), key), 11)
        return F.log((bits + 0.5) / float(1 << 53)) / weight

    draws = [F.struct(draw(c, w).alias("draw"), F.lit(c).alias("child")) for c, w in weights.items()]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["child"]


def shard_of(key: Column, n_shards: int) -> Column:
    """The shard from 0 to ``n_shards - 1`` that a row with this key belongs to."""

    def descend(level: str, tree: dict | list) -> Column:
        if isinstance(tree, list):
            return _winner(key, level, dict.fromkeys(tree, 1))
        size = lambda node: len(node) if isinstance(node, list) else sum(map(size, node.values()))
        child = _winner(key, level, {c: size(node) for c, node in tree.items()})
        below = {c: descend("shard" if isinstance(node, list) else "rack", node) for c, node in tree.items()}
        return F.element_at(F.create_map(*[x for c, col in below.items() for x in (F.lit(c), col)]), child)

    return descend("region", topology(n_shards)).cast("int")


def assign_shards(
    documents: DataFrame, n_shards: int = 16, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its shard, its slot there, and its shard if there were one more."""
    text, key = F.coalesce(F.col(text_column), F.lit("")), F.col(id_column)
    placed = materialize(
        documents.select(
            key.alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            shard_of(key, n_shards).alias("shard"),
            shard_of(key, n_shards + 1).alias("grown_shard"),
        )
    )
    blocks = placed.count() // (ROWS_PER_BLOCK * n_shards) + 1
    placed = placed.withColumn("block", F.pmod(F.xxhash64(F.lit("block"), "doc_id", "text_crc32"), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "block")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    inside = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("place", F.row_number().over(inside) - 1)
        .join(starts, ["shard", "block"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("key").alias("law"),
            "shard",
            (F.col("start") + F.col("place")).cast("long").alias("slot"),
            "grown_shard",
        )
    )
